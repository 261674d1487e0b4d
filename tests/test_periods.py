from bookend.operators.periods import fill_periods


def test_fills_gaps_of_any_length_without_duplicates(spark):
    counts = {
        ("a", -3): 1,
        ("a", -2): 2,
        ("a", 4094): 3,
        ("a", 8191): 4,
        ("a", 30_000): 5,
    }
    counts["b", 7] = 6
    rows = [(*key, count) for key, count in counts.items()]
    series_df = spark.createDataFrame(rows, "topic string, hour bigint, records bigint")
    filled_df = fill_periods(series_df, "hour", key=["topic"]).select(
        "topic", "hour", "records"
    )
    expected_keys = [*(("a", hour) for hour in range(-3, 30_001)), ("b", 7)]
    assert sorted(filled_df.collect()) == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]
