"""Heuristic quality rules: a table of thresholds, compiled into one projection.

Every measure is a built-in expression of a single text, so the operator needs no shuffle and no
Python on the executors, and serves streams as well as tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookend.llm.corpus import WORD_PATTERN, let, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The commonest function words of English, German, French and Spanish, a line for each.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur pas au
    de la que el en y a los del se las por un para con no una su al lo es
""".split()


@dataclass(frozen=True)
class Threshold:
    """A text of at least ``from_words`` words fails if its ``measure`` is outside the bounds."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 1


THRESHOLDS = (
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.05, from_words=40),
    Threshold("duplicate_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``documents`` with the measures of their ``text`` and the verdict of ``thresholds``.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (those equal to an earlier one) and ``n_repeat_words`` (in five-word runs that occur twice).
    Per word: ``mean_word_length``, ``symbol_ratio`` and ``stop_word_ratio``. Per line:
    ``duplicate_line_ratio``, ``bullet_line_ratio`` and ``ellipsis_line_ratio``. A threshold may
    name any of them, and a measure that equals its bound passes.

    ``base_failed`` marks a text with under ten words, or over a fifth of them repeated.
    ``failed_rules`` names the measures out of bounds. A document is ``kept`` if neither applies.

    A null or empty text has zero counts and null ratios, and is not kept. Each row is judged on
    its own, whatever its id, however long its text and however often it repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        parts, lambda of: _compute_counts(text, of["words"], of["lines"], stop_words)
    )
    return with_struct_fields(
        documents,
        let(counts, lambda counted: _evaluate_thresholds(counted, thresholds)),
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def is_stop_word(word: Column) -> Column:
        return F.lower(F.rtrim(word, F.lit(".,;:"))).isin(*stop_words)

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def trails_off(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(r"\.{3}$|…$")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text)
        - F.length(F.regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "stop_words": F.size(F.filter(words, is_stop_word)),
        "bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "ellipsis_lines": F.size(F.filter(lines, trails_off)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window that occurs twice. Sorting puts equal ones together."""

    def window(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + step] for step in range(REPEAT_WINDOW)))

    def numbered(run: Column, start: Column) -> Column:
        return F.struct(run.alias("run"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["run"].isin(
                F.get(ordered, at - 1)["run"], F.get(ordered, at + 1)["run"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, at: F.get(starts, at + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count(windows: Column) -> Column:
        starts = let(F.sort_array(F.transform(windows, numbered)), repeated_starts)
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(let(starts, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), window)
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    words = counts["n_words"]
    lines = counts["n_lines"]
    reported = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    measures = {name: counts[name] for name in reported} | {
        "mean_word_length": F.try_divide(counts["word_chars"], words),
        "symbol_ratio": F.try_divide(counts["n_symbols"], words),
        "stop_word_ratio": F.try_divide(counts["stop_words"], words),
        "duplicate_line_ratio": F.try_divide(counts["n_dup_lines"], lines),
        "bullet_line_ratio": F.try_divide(counts["bullet_lines"], lines),
        "ellipsis_line_ratio": F.try_divide(counts["ellipsis_lines"], lines),
    }
    if unknown := {rule.measure for rule in thresholds} - set(measures):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(measures)}"
        )

    def breach(rule: Threshold) -> Column:
        value = measures[rule.measure]
        outside = (value < F.lit(rule.least)) | (value > F.lit(rule.most))
        return F.when((words >= rule.from_words) & outside, rule.measure)

    failed = F.array_compact(F.array(*map(breach, thresholds)).cast("array<string>"))
    repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words
    base_failed = (words < MIN_WORDS) | repetitive
    return F.struct(
        *(value.alias(name) for name, value in measures.items()),
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
