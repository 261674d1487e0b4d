"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing ``labels`` and ``benchmark``. Every stage except the
last preserves its input columns, so extra columns pass through regardless of their names. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.llm.corpus import held_out, read_table
from bookend.llm.decontamination import find_contamination
from bookend.llm.jobs import TRAINING_TOKENIZER
from bookend.llm.line_dedup import dedupe_lines
from bookend.llm.near_dedup import drop_near_duplicates
from bookend.llm.packing import tokenize_and_split, pack_pieces
from bookend.llm.quality_classifier import fit_quality_model, score_quality
from bookend.llm.tokenizer import tokenizer_path
from bookend.sources.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by the quality classifier, scoring each row independently.

    Rows with null or blank text are dropped. If no document is labelled, all other rows are kept.
    """
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        score_quality(_wrap_rows_in_struct(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars`` to match.

    Documents left blank by deduplication are dropped; those already blank are unchanged. Duplicate
    rows count as a single document and are all retained.
    """
    deduped_df = dedupe_lines(_wrap_rows_in_struct(docs)).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_n_chars = F.when(F.col("n_removed") > 0, text_length)
        row = row.withField("n_chars", updated_n_chars.otherwise(F.col("row.n_chars")))
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each near-duplicate cluster.

    A document with no words forms a singleton cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap any benchmark item. Null and empty texts are always kept."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token ``ids`` and assign each a sequence and offset.

    Null or empty text produces only the EOS token. Use ``bookend.llm.packing.assemble_sequences``
    to concatenate the pieces.
    """
    return pack_pieces(tokenize_and_split(docs, tokenizer_path(TRAINING_TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back,
    so losing an executor never forces an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct protecting input columns from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
