"""Corpus-wide deduplication of lines that match an earlier line exactly or within one word edit.

Two lines are one edit apart only if deleting at most one word from each makes them equal (Mor and
Fraenkel, 1982; Bocek, Hunt and Stiller, 2007). Each line emits these deletion variants as hashed
keys, lines that share a key become candidates, and their edit distance is then verified on the
words. All steps use built-in functions, and none generates all pairs for a key: each line is
compared with one earlier line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookend.functions.sql import named_columns, union_by_name
from bookend.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    let,
    checkpoint_and_cleanup,
    normalize_whitespace,
    enrich_documents,
)

MIN_WORDS = 5

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "line_no"]
_NO_DELETION = -1
_NUM_SALTS = 1024


def dedupe_lines(documents: DataFrame, least_words: int = MIN_WORDS) -> DataFrame:
    """Remove every line that duplicates an earlier one from the ``text`` of ``documents``.

    Lines are split on line feeds and compared as sequences of words, so spacing does not matter.
    Two lines are duplicates if they are equal, or if both have at least ``least_words`` words and
    inserting, deleting or substituting one word makes them equal. Lines are ordered by document
    identity (see ``bookend.llm.corpus``), then by line number. They are compared with all earlier
    input lines, including removed ones. ``n_lines`` is the original line count, ``n_removed`` is
    the number of lines removed, and ``removed_lines`` holds their zero-based line numbers.

    Blank lines are always kept. A null text stays null and has no lines. Every row is returned,
    even if all its lines are removed, and duplicate rows get the same result.
    """
    if least_words < 2:
        raise ValueError(
            "any two lines of one word are an edit apart; least_words must exceed 1"
        )
    first_occurrences = checkpoint_and_cleanup(
        _first_occurrences(documents, least_words)
    )
    candidate_lines = checkpoint_and_cleanup(
        _with_line_text(_find_candidate_lines(first_occurrences), documents)
    )
    near_duplicates = _verify_candidates(
        _find_candidate_pairs(_deletion_variants(candidate_lines)), candidate_lines
    )
    tagged_lines = union_by_name(
        first_occurrences.selectExpr(*IDENTITY_COLUMNS, "line_no AS first"),
        near_duplicates.selectExpr(*IDENTITY_COLUMNS, "line_no AS near"),
    )
    retained_lines_expr = (
        "sort_array(array_except(collect_set(first), collect_set(near)))"
    )
    summaries = checkpoint_and_cleanup(
        tagged_lines.groupBy(IDENTITY_COLUMNS).agg(
            *named_columns(staying=retained_lines_expr)
        )
    )
    return enrich_documents(
        documents,
        summaries,
        lambda summary: _keep_lines(F.coalesce(summary["staying"], F.array())),
    )


def _first_occurrences(documents: DataFrame, least_words: int) -> DataFrame:
    """Return the position and ``halves`` hashes of the first occurrence of each distinct line."""
    exploded = documents.select(*identity_columns(), "text").select(
        *IDENTITY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = exploded.withColumn("line", normalize_whitespace(F.col("line")))
    with_word_counts = lines.selectExpr(
        "*", "1 + octet_length(line) - octet_length(replace(line, ' ')) AS words"
    )
    # Key blank lines by position, so they are never treated as duplicates.
    dedup_key = f"if(line = '', concat_ws('\\n', {', '.join(_POSITION_COLUMNS)}), line)"
    keyed = with_word_counts.select(
        F.struct(*_POSITION_COLUMNS, _half_hashes(least_words).alias("halves")).alias(
            "copy"
        ),
        *named_columns(
            low=f"xxhash64({dedup_key})", high=f"xxhash64(words, {dedup_key})"
        ),
    )
    return (
        keyed.groupBy("low", "high").agg(F.min("copy").alias("first")).select("first.*")
    )


def _half_hashes(least_words: int) -> Column:
    """Hash both halves of a ``line``, sized for its actual word count and for one extra word."""
    hashes = [
        F.expr(
            f"xxhash64({side}, substring_index(line, ' ', {side} * int((words + {extra}) / 2)))"
        )
        for side in (1, -1)
        for extra in (0, 1)
    ]
    return F.when(F.col("words") >= least_words, F.array_distinct(F.array(*hashes)))


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Return the positions of lines that share a half hash with another line.

    A single edit leaves one half unchanged, so no other line can have a near duplicate. The counts
    are checkpointed before the join, so adaptive query execution can split skewed join keys.
    """
    halves = first_occurrences.select(
        *_POSITION_COLUMNS, F.explode("halves").alias("half")
    )
    shared_halves = halves.groupBy("half").count().filter("count > 1").select("half")
    return halves.join(checkpoint_and_cleanup(shared_halves), "half", "semi").select(
        *_POSITION_COLUMNS
    )


def _with_line_text(positions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per distinct position, as a ``place`` struct with its normalized ``line``."""
    line_numbers = positions.groupBy(IDENTITY_COLUMNS).agg(
        F.collect_set("line_no").alias("numbers")
    )
    texts = documents.select(*identity_columns(), "text").join(
        line_numbers, IDENTITY_COLUMNS
    )

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda line_no: F.struct(line_no, lines[line_no]))

    line_columns = F.inline(let(F.split("text", "\n"), select_lines)).alias(
        "line_no", "line"
    )
    exploded = texts.select(*IDENTITY_COLUMNS, line_columns)
    normalized = exploded.select(
        F.struct(*_POSITION_COLUMNS).alias("place"), normalize_whitespace(F.col("line"))
    )
    return normalized.toDF("place", "line").dropDuplicates(["place"])


def _deletion_variants(lines: DataFrame) -> DataFrame:
    """Compute a ``key`` for each full line, and for each variant with the word at ``cut`` deleted.

    A key is the XOR of the hashes of all (word, position) pairs. Deleting a word shifts later words
    left by one, so running XORs give each key in constant time, regardless of line length.
    """
    words = lines.repartition("place").select(
        "place", F.posexplode(F.split("line", " ")).alias("cut", "word")
    )
    hashed = words.selectExpr(
        "place",
        "cut",
        "xxhash64(word, cut) AS as_is",
        "xxhash64(word, cut - 1) AS moved",
    )
    line_window = Window.partitionBy("place").orderBy("cut")
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = F.bit_xor("as_is").over(running_window).bitwiseXOR(F.col("as_is"))
    suffix_hash = (
        F.bit_xor("moved")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("moved").over(running_window))
    )
    keys = hashed.select(
        "place",
        "cut",
        prefix_hash.bitwiseXOR(suffix_hash).alias("shortened"),
        F.when(F.col("cut") == 0, F.bit_xor("as_is").over(full_window)).alias("whole"),
    )
    variants = keys.selectExpr(
        "place", f"stack(2, shortened, cut, whole, {_NO_DELETION}) AS (key, cut)"
    )
    return variants.filter("key IS NOT NULL")


def _find_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Pair each line (``place``) with an earlier line (``partner``) that shares a variant key.

    Lines with the same key and deletion index differ only in that word, so any earlier one is
    enough. Most find a match within their salt bucket, and only the first line of each bucket is
    then matched across the whole key. That stage also pairs full lines with lines one word longer.
    """
    position = F.col("place")
    is_full_line = F.col("cut") == _NO_DELETION
    salted_window = Window.partitionBy(
        "key", "cut", F.pmod(F.xxhash64("place"), _NUM_SALTS)
    )
    bucket_matches = variants.withColumn("partner", F.min("place").over(salted_window))
    key_window = Window.partitionBy("key")
    first_substituted = F.min("place").over(Window.partitionBy("key", "cut"))
    first_longer = F.min(F.when(~is_full_line, position)).over(key_window)
    first_shorter = F.min(F.when(is_full_line, position)).over(key_window)
    first_per_bucket = bucket_matches.filter("partner = place").repartition("key")
    key_matches = first_per_bucket.withColumn(
        "partner",
        F.least(first_substituted, F.when(is_full_line, first_longer), first_shorter),
    )
    return (
        union_by_name(bucket_matches, key_matches)
        .filter("partner < place")
        .select("place", "partner")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the positions of candidate lines that are within one edit of their ``partner``."""
    pairs = candidates.join(lines.toDF("partner", "other"), "partner").join(
        lines, "place"
    )
    words = F.struct(
        F.split("line", " ").alias("own"), F.split("other", " ").alias("other")
    )
    is_near_duplicate = let(
        words, lambda pair: _within_one_edit(pair["own"], pair["other"])
    )
    return pairs.filter(is_near_duplicate).select("place.*")


def _within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two arrays are at most one edit apart.

    Skip the first mismatch in the longer array (both, if equally long) and compare the remainders.
    """

    def get_suffix(words: Column, other: Column, mismatch_pos: Column) -> Column:
        skip = (F.size(words) >= F.size(other)).cast("int")
        return F.slice(words, mismatch_pos + skip, F.size(words))

    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    first_mismatch = F.greatest(F.array_position(matches, False).cast("int"), F.lit(1))
    return let(
        first_mismatch,
        lambda pos: get_suffix(left, right, pos) == get_suffix(right, left, pos),
    )


def _keep_lines(retained_line_numbers: Column) -> Column:
    """Build a document's result struct, keeping only the lines in ``retained_line_numbers``."""

    def build_result(lines: Column) -> Column:
        line_count = F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint")
        line_numbers = F.coalesce(
            F.transform(lines, lambda _, line_no: line_no), F.array()
        )
        text = F.array_join(
            F.transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
        )
        return F.struct(
            F.when(lines.isNotNull(), text).alias("text"),
            line_count.alias("n_lines"),
            (line_count - F.size(retained_line_numbers)).alias("n_removed"),
            F.array_except(line_numbers, retained_line_numbers).alias("removed_lines"),
        )

    return let(F.split("text", "\n"), build_result)
