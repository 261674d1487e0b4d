"""URL allowlist and blocklist filtering without joining pages to the rules table.

A rule has a ``host`` and a ``path``. It matches URLs on that host or its subdomains whose path
starts with the rule's path. Each URL therefore has a few candidate *keys*, one per rule that could
match it. A Bloom filter cascade, built against the keys of all pages, determines exactly which
candidates are in the rules table.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookend.llm.bloom_cascade import MAX_FILTER_BYTES, with_first_match_index

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; its ASCII letters are
    lowercased. The path extends to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching rule wins, with ties broken by the longer host, then ``block``
    over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    ``rules`` follows ``RULES_SCHEMA``. A null path matches every path. Duplicate rules have no
    effect, and rules with no host, an unknown verdict or a path without a leading slash are
    ignored. At most ``max_bytes`` of filters are broadcast at once; larger rule sets are processed
    in shards, with the same result. Pages are evaluated independently. ``pages`` is read more than
    once and must return the same URLs each time.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    valid_rules = rules.select(
        "verdict",
        _lowercase_host(F.col("host")).alias("host"),
        F.ifnull("path", F.lit("")).alias("path"),
    ).filter(
        F.col("verdict").isin(*VERDICTS)
        & F.expr("host <> '' AND left(path, 1) IN ('', '/')")
    )

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lowercase_host(host), "path": path})
    candidates = _candidate_rules(valid_rules)
    candidate_keys = F.transform(
        candidates, lambda rule: _rule_key(rule["verdict"], rule["host"], rule["path"])
    )

    rule_keys = valid_rules.select(_rule_key("verdict", "host", "path").alias("key"))
    probed = with_first_match_index(
        parsed, "rule", candidate_keys, rule_keys, max_bytes
    )
    result_columns = {
        "rule": F.concat("rule.host", "rule.path"),
        "verdict": F.coalesce("rule.verdict", F.lit(default)),
    }
    return probed.withColumn("rule", F.get(candidates, F.col("rule"))).withColumns(
        result_columns
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _rule_key(verdict: Column | str, host: Column | str, path: Column | str) -> Column:
    return F.concat_ws("#", verdict, host, path)


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the candidate rules for a row's ``host`` and ``path``, highest priority first.

    A rule's shape is its verdict, host label count and path length. Only shapes present in
    ``rules`` generate candidates, so the number of keys is bounded regardless of URL length.
    """
    host, path = F.col("host"), F.col("path")
    rule_shape = F.struct(
        "verdict", _label_count(host).alias("labels"), F.length(path).alias("length")
    )
    (shapes_json,) = rules.agg(F.to_json(F.collect_set(rule_shape))).first()
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<verdict: string, labels: int, length: int>>"
    )

    def is_applicable(shape: Column) -> Column:
        return (shape["labels"] <= _label_count(host)) & (
            shape["length"] <= F.length(path)
        )

    def build_candidate(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return F.struct(
            F.array(F.length(suffix) + shape["length"], shape["labels"]).alias(
                "strength"
            ),
            shape["verdict"].alias("verdict"),
            suffix.alias("host"),
            F.left(path, shape["length"]).alias("path"),
        )

    return F.sort_array(
        F.transform(F.filter(shapes, is_applicable), build_candidate), asc=False
    )


def _label_count(host: Column) -> Column:
    return 1 + F.length(host) - F.length(F.replace(host, F.lit(".")))
