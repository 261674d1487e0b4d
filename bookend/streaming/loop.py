"""Run the correlation service and the acknowledger as a streaming feedback loop.

A streaming plan cannot be cyclic, so the jobs exchange records through output topic directories.
"""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.records import KEY_TEXT
from bookend.functions.sql import (
    KEY_HASH,
    sql_list,
    named_columns,
    union_by_name,
    with_key_hash,
)
from bookend.operators.messages import to_booking_id
from bookend.sources.folders import Location
from bookend.sources.logs import POSITION_COLUMNS, stream_log
from bookend.sources.outputs import ORPHANS
from bookend.streaming.consumers import (
    CONFIRMATIONS_TABLE,
    Acknowledger,
    ConfirmationLander,
)
from bookend.streaming.replay import NUM_DELIVERIES, Replay
from bookend.streaming.service import CorrelationService
from bookend.topics import BOOKING_REQUESTS, BOOKING_RESPONSES, POSTING_REQUESTS, Topic


def round_trip_stream(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    state_dir: Location | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Run the loop until every request has a response, and return a summary per booking.

    Every request is forwarded and acknowledged. The split between confirmations and orphan
    responses depends on timing, as a request can supersede another that is still in flight.
    """
    replay = Replay(spark, data_dir, output_dir, state_dir, deliveries)
    output, state = replay.output, replay.state

    def read_service_input(topic: Topic) -> DataFrame:
        source_dir = (
            replay.inbox if topic is POSTING_REQUESTS else output / "acknowledger"
        )
        return stream_log(spark, source_dir / topic.name)

    service_dir = output / "service"
    service = CorrelationService(
        spark, read_service_input, service_dir, state / "service"
    )
    acknowledger = Acknowledger(
        spark, service_dir, output / "acknowledger", state / "acknowledger"
    )
    ingester = ConfirmationLander(
        spark, service_dir, output / "lander", state / "lander"
    )

    with replay:
        for _ in replay.deliver([POSTING_REQUESTS]):
            service.catch_up()
            acknowledger.catch_up()
        while service.catch_up() and acknowledger.catch_up():
            continue
        ingester.catch_up()
    return _summarize_bookings(service, acknowledger, ingester)


def _summarize_bookings(
    service: CorrelationService,
    acknowledger: Acknowledger,
    ingester: ConfirmationLander,
) -> DataFrame:
    """Aggregate the three jobs' tables into one summary row per booking."""

    def tag_step(
        df: DataFrame, step: str, booking_id_expr: str, *columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{step}' AS step", f"{booking_id_expr} AS booking_id", *columns
        )

    def aggregate_by_booking(df: DataFrame, **agg_exprs: str) -> DataFrame:
        hashed = with_key_hash(df, "booking_id")
        return hashed.groupBy(KEY_HASH, "booking_id").agg(*named_columns(**agg_exprs))

    order_columns = ("record_ts", *POSITION_COLUMNS)
    ingested = ingester.outputs.read(CONFIRMATIONS_TABLE)
    confirmed = tag_step(
        ingested,
        "confirmed",
        to_booking_id("payment_uid"),
        "correlation_id",
        *order_columns,
    )
    all_steps = union_by_name(
        tag_step(service.outputs.read(BOOKING_REQUESTS.name), "forwarded", KEY_TEXT),
        tag_step(
            acknowledger.outputs.read(BOOKING_RESPONSES.name), "acknowledged", KEY_TEXT
        ),
        confirmed,
        tag_step(service.outputs.read(ORPHANS), "orphaned", KEY_TEXT),
        tag_step(service.store.read(), "pending", "booking_id"),
    )
    counts = aggregate_by_booking(
        all_steps,
        forwarded="count_if(step = 'forwarded')",
        acknowledged="count_if(step = 'acknowledged')",
        confirmed="count_if(step = 'confirmed')",
        orphans="count_if(step = 'orphaned')",
        still_pending="any(step = 'pending')",
    )
    # max_by on a string forces a sort-based aggregation, so keep it separate from the counts.
    latest_id_expr = f"max_by(correlation_id, struct({sql_list(*order_columns)}))"
    latest_correlation_ids = aggregate_by_booking(
        confirmed, last_correlation_id=latest_id_expr
    )
    summary = counts.join(latest_correlation_ids, [KEY_HASH, "booking_id"], "left")
    return summary.selectExpr(f"* EXCEPT ({KEY_HASH}, still_pending)", "still_pending")
