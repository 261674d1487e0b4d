import random
import re

import pytest
from pyspark.sql import functions as F

from bookend.llm.bloom_cascade import BloomCascade, build_cascade
from bookend.llm.jobs import URL_RULES
from bookend.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.llm.support import assert_columns_preserved, frame, with_clashing_columns

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/x#/y",
    "http://É.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com.test/en/",
    "http://.net/es/",
    "http://a.net:80/es/",
    "x://example.net/fr/\n?to=http://example.org/",
    "http://" + "sub." * 20_000 + "example.com/en/" + "p" * 200_000,
]


def make_pages_df(spark, urls):
    return frame(spark, ((None, url) for url in urls)).toDF("page_id", "url")


def expected_filter_result(url: str | None, rules, default_verdict: str) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return host, path, rule, verdict


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe_df.filter("id % 100 = 0"), universe_df)
    is_member = cascade.first_listed(spark, F.array("key")).isNotNull()
    assert universe_df.filter(is_member != (F.col("id") % 100 == 0)).count() == 0
    assert len(cascade.levels) >= 3 and cascade.size_bytes < 4 * 600
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, most_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def random_host_and_path(max_labels: int, max_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_chars)))

    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), *random_host_and_path(3, 3))
            for _ in range(60)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS[:5],
        *("http://" + "".join(random_host_and_path(4, 5)) for _ in range(500)),
    ]
    input_df = with_clashing_columns(
        make_pages_df(spark, urls), "host", "rule", "verdict"
    )
    result = apply_url_rules(
        input_df, spark.createDataFrame(rules, RULES_SCHEMA), "block"
    ).collect()
    assert len(result) == len(urls)
    for row in result:
        assert (row.host, row.path, row.rule, row.verdict) == expected_filter_result(
            row.url, rules, "block"
        )
    assert_columns_preserved(result)


def test_rules_exceeding_broadcast_limit_are_sharded(spark, monkeypatch):
    broadcast_sizes = []
    original_first_listed = BloomCascade.first_listed

    def spy_first_listed(cascade, *args):
        broadcast_sizes.append(cascade.size_bytes)
        return original_first_listed(cascade, *args)

    monkeypatch.setattr(BloomCascade, "first_listed", spy_first_listed)
    rules = [("block", f"{n}.test", "/") for n in range(900)]
    rules += [("allow", f"{n}.test", "/x") for n in range(0, 900, 3)]
    urls = [None, *(f"http://www.{n}.test/x" for n in range(0, 1200, 2))]
    rules_df = spark.createDataFrame(rules, RULES_SCHEMA)
    result = apply_url_rules(
        with_clashing_columns(make_pages_df(spark, urls)), rules_df, "allow", 1024
    ).collect()
    assert (
        len(result) == len(urls)
        and len(broadcast_sizes) > 1
        and max(broadcast_sizes) <= 1024
    )
    for row in result:
        assert (row.host, row.path, row.rule, row.verdict) == expected_filter_result(
            row.url, rules, "allow"
        )
    assert_columns_preserved(result)


def test_handles_edge_case_rules(spark):
    rules = [
        ("block", "A.Test", None),
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
    ] * 2
    rules += [(None, "c.test", "/"), ("block", None, "/"), ("block", "c.te", "st/")]
    urls = ["x://a.test", "x://b.test/", "x://c.test/"]
    result_df = apply_url_rules(
        make_pages_df(spark, urls), spark.createDataFrame(rules, RULES_SCHEMA)
    )
    assert [(row.rule, row.verdict) for row in result_df.orderBy("url").collect()] == [
        ("a.test", "block"),
        ("b.test/", "block"),
        (None, "allow"),
    ]


def test_handles_empty_pages_or_rules(spark):
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    assert apply_url_rules(make_pages_df(spark, []), rules_df).collect() == []
    row = apply_url_rules(
        make_pages_df(spark, ["x://example.com/en/"]), rules_df.limit(0)
    ).first()
    assert (row.rule, row.verdict) == (None, "allow")
