"""SparkSession factories tuned for these jobs. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches repeat the same plans, so cache generated code and reuse it across query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Create a local session with error-only logging and one shuffle partition per core."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("bookend")
    spark = builder.config(map=SETTINGS | local_settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_submit_session() -> SparkSession:
    """Create a session whose master and resources are configured by ``spark-submit``."""
    return SparkSession.builder.appName("bookend").config(map=SETTINGS).getOrCreate()
