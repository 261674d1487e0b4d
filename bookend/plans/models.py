"""Prediction models trained on historical traffic.

Each job holds out the last days of the logs, trains only on earlier data, and returns its
predictions alongside the actual values, so that accuracy can be evaluated from the result.
"""

from pyspark.sql import DataFrame, SparkSession

from bookend.functions.clock import DAY_MS, HOUR_MS, period_number, period_start
from bookend.functions.records import PRODUCER
from bookend.functions.sql import sql_list, named_columns
from bookend.operators.codec import valid
from bookend.operators.correlate import CONFIRMED, UNTIL_NEXT_MS, get_request_outcomes
from bookend.operators.positions import count_records
from bookend.operators.regression import means, medians, predict
from bookend.plans.inputs import read_events, read_requests
from bookend.sources.logs import POSITION_COLUMNS, RECORD_ID_COLUMNS, DataSource
from bookend.sources.scratch import keep

# A request payload usually has the format "<route> <amount> <currency> <memo>". Amounts are
# bucketed on a base-3 log scale.
_ROUTE = r"regexp_extract(payload, '^(\\p{L}+) [0-9]', 1)"
_AMOUNT = r"try_cast(regexp_extract(payload, '^\\p{L}+ ([0-9]{1,18})\\b', 1) AS double)"
_FEATURES = {
    "producer": PRODUCER,
    "route": f"ifnull({_ROUTE}, '')",
    "amount_band": f"ifnull(floor(log(3, 1 + {_AMOUNT})), -1)",
}
_HOUR_OF_WEEK = ("producer", "hour_of_day", "weekday")


def _train_test_split(
    spark: SparkSession, data: DataSource, days: int
) -> tuple[DataFrame, DataFrame]:
    """Split requests, with their features and outcomes, into training and test sets.

    The cutoff is ``days`` before the start of the latest request's day. The training set contains
    only requests that received a response before the cutoff.
    """
    feature_exprs = (
        f"if(is_response, NULL, {expr}) AS {name}" for name, expr in _FEATURES.items()
    )
    events = read_events(spark, data, "status", *feature_exprs)
    requests = keep(
        get_request_outcomes(events, "record_ts", "status").selectExpr(
            *POSITION_COLUMNS,
            *_FEATURES,
            f"{period_number('record_ts', DAY_MS)} AS asked_on",
            f"if({CONFIRMED}, {period_number('next.record_ts', DAY_MS)}, NULL) AS answered_on",
            f"if({CONFIRMED}, {UNTIL_NEXT_MS}, NULL) AS actual_ms",
            "next.status = 'FAIL' AS failed",
        )
    )
    (cutoff_day,) = requests.selectExpr(f"coalesce(max(asked_on), 0) - {days}").first()
    return requests.filter(f"answered_on < {cutoff_day}"), requests.filter(
        f"asked_on >= {cutoff_day}"
    )


def predict_booking_failure(
    spark: SparkSession, data: DataSource, days: int = 2
) -> DataFrame:
    """Predict the failure probability of recent requests.

    The baseline is the producer's failure rate, with additive effects for the route and the
    amount band.
    """
    train_df, test_df = _train_test_split(spark, data, days)
    labeled_df = train_df.filter("failed IS NOT NULL").selectExpr(
        "*", "int(failed) AS label"
    )
    predictions = predict(labeled_df, test_df, list(_FEATURES), means, untrained=0.5)
    probability_expr = "round(least(greatest(prediction, 0), 1), 8) AS fail_probability"
    return predictions.selectExpr(*POSITION_COLUMNS, probability_expr, "failed")


def predict_response_latency(
    spark: SparkSession, data: DataSource, days: int = 2
) -> DataFrame:
    """Predict the response latency of recent requests.

    Producer, route and amount each contribute a multiplicative factor. The factors are fitted to
    median latencies, so slow outliers do not inflate them.
    """
    train_df, test_df = _train_test_split(spark, data, days)
    labeled_df = train_df.selectExpr("*", "log1p(actual_ms) AS label")
    latency_expr = "round(greatest(expm1(prediction), 0), 3) AS predicted_ms"
    predictions = predict(labeled_df, test_df, list(_FEATURES), medians, untrained=0.0)
    return predictions.selectExpr(*POSITION_COLUMNS, latency_expr, "actual_ms")


def forecast_request_volume(
    spark: SparkSession, data: DataSource, days: int = 2
) -> DataFrame:
    """Forecast each producer's hourly request volume for the last ``days`` days of the logs.

    The baseline is the producer's mean for that hour of day, with no outlier clipping. Where noise
    could explain the daily profile, it is shrunk towards the overall mean by at most a third. A
    weekday effect is then added, weighted by how consistently it recurs across weeks, so a weekly
    batch is forecast in full but a one-off spike is not.
    """
    requests = valid(read_requests(spark, data)).selectExpr(
        *RECORD_ID_COLUMNS,
        f"{PRODUCER} AS producer",
        f"{period_number('record_ts', HOUR_MS)} AS hour",
    )
    hourly_counts = keep(count_records(requests, ("producer", "hour")))
    first_hour, last_hour = hourly_counts.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), 0)"
    ).first()
    train_days = range(first_hour // 24, last_hour // 24 + 1 - days)
    cutoff_hour = train_days.stop * 24
    num_train_days = max(len(train_days), 1)

    calendar_columns = named_columns(
        hour_of_day="pmod(hour, 24)", weekday="pmod(floor(hour / 24), 7)"
    )
    train_df = hourly_counts.filter(f"hour < {cutoff_hour}")
    aggregates = named_columns(total="sum(records)", squares="sum(pow(records, 2))")
    weekday_counts = [
        len(train_days[(weekday - train_days.start) % 7 :: 7]) for weekday in range(7)
    ]
    producers = train_df.select("producer").distinct()
    hour_of_week_stats = (
        producers.selectExpr("producer", "explode(sequence(0L, 7 * 24 - 1)) AS hour")
        .select("producer", *calendar_columns)
        .join(
            train_df.groupBy("producer", *calendar_columns).agg(*aggregates),
            list(_HOUR_OF_WEEK),
            "left",
        )
        .fillna(0)
        .selectExpr("*", f"array({sql_list(*weekday_counts)})[int(weekday)] AS weeks")
    )
    return (
        producers.selectExpr(
            "*",
            f"explode(sequence({cutoff_hour}L, {cutoff_hour + 24 * days - 1}L)) AS hour",
        )
        .select("*", *calendar_columns)
        .join(
            _build_weekly_forecast(hour_of_week_stats, num_train_days),
            list(_HOUR_OF_WEEK),
        )
        .join(hourly_counts, ["producer", "hour"], "left")
        .selectExpr(
            "producer",
            f"{period_start('hour', HOUR_MS)} AS hour_start",
            "forecast",
            "coalesce(records, 0) AS actual",
        )
    )


def _build_weekly_forecast(
    hour_of_week_stats: DataFrame, num_train_days: int
) -> DataFrame:
    """Compute the ``forecast`` per producer and hour of week from ``num_train_days`` days of data.

    Each input row holds the number of observations (``weeks``), and the sum (``total``) and sum of
    squares (``squares``) of the request counts.
    """

    def sum_over_producer(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY producer)"

    fitted = hour_of_week_stats.selectExpr(
        "*",
        f"sum(total) OVER (PARTITION BY producer, hour_of_day) / {num_train_days} AS usual",
        f"{sum_over_producer('total')} / {24 * num_train_days} AS level",
    ).selectExpr(
        "*",
        "total - weeks * usual AS excess",
        "squares - 2 * total * usual + weeks * usual * usual AS scatter",
    )
    pair_count = sum_over_producer("weeks * (weeks - 1D)")
    residual_sum_squares = sum_over_producer(
        "scatter - try_divide(excess * excess, weeks)"
    )
    variance_components = fitted.selectExpr(
        "*",
        f"{sum_over_producer('pow(usual - level, 2)')} / (7 * 23) AS daily",
        f"{sum_over_producer('scatter')} / {24 * max(num_train_days - 1, 1)} AS noise",
        f"greatest(try_divide({sum_over_producer('excess * excess - scatter')}, {pair_count}), 0) AS recurring",
        f"try_divide({residual_sum_squares}, {sum_over_producer('greatest(weeks - 1, 0)')}) AS between_weeks",
    )
    shrinkage = (
        f"least(try_divide(noise / {num_train_days}, daily), 1 / 3) * (level - usual)"
    )
    residual_variance = "greatest(if(weeks > 1, between_weeks, noise - recurring), 0)"
    weekday_effect = (
        f"try_divide(recurring * excess, weeks * recurring + {residual_variance})"
    )
    forecast_expr = (
        f"greatest(usual + {shrinkage} + ifnull({weekday_effect}, 0), 0) AS forecast"
    )
    return variance_components.selectExpr(*_HOUR_OF_WEEK, forecast_expr)
