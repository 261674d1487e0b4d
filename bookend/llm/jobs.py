"""Jobs that run each operator on its full input table in a data folder, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookend.llm.corpus import held_out, read_table, normalize_whitespace
from bookend.llm.decontamination import find_contamination
from bookend.llm.language_id import fit_languages, identify_language
from bookend.llm.line_dedup import dedupe_lines
from bookend.llm.near_dedup import find_near_duplicates
from bookend.llm.packing import tokenize_and_split, pack_pieces
from bookend.llm.quality_classifier import fit_quality_model, score_quality
from bookend.llm.quality_rules import apply_quality_rules
from bookend.llm.substring_dedup import dedupe_substrings
from bookend.llm.tokenizer import tokenizer_path
from bookend.llm.url_filter import apply_url_rules
from bookend.sources.logs import DataSource

TRAINING_TOKENIZER = "word_bpe_49k.json"

# The crawl's allow/block rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score every document with a classifier trained without the ``held_out`` third's labels."""
    documents = read_table(spark, data, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data, "labels").filter(~held_out())
    )
    scored = score_quality(documents, model).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "score", "predicted")


def quality_verdicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and any rules it fails."""
    verdicts = apply_quality_rules(read_table(spark, data, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def predicted_languages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict every document's language, using prototypes fitted without the ``held_out`` third."""
    documents = read_table(spark, data, "documents").withColumn("held_out", held_out())
    predictions = identify_language(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Allow or block every page according to the longest matching rule in ``URL_RULES``."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("verdict", "host", "path")
    verdicts = apply_url_rules(read_table(spark, data, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining-text hash."""
    deduped = dedupe_substrings(read_table(spark, data, "documents"))
    digest = F.sha2(normalize_whitespace(F.coalesce("text", F.lit(""))), 256).alias(
        "kept_sha256"
    )
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def repeated_lines(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate lines and return each document's remaining text and removed line numbers."""
    deduped = dedupe_lines(read_table(spark, data, "documents"))
    return deduped.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def near_duplicate_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Assign every document to a near-duplicate cluster, and flag one per cluster to keep."""
    clustered = find_near_duplicates(read_table(spark, data, "documents"))
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def benchmark_overlaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and overlapping spans."""
    tables = (read_table(spark, data, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id", "contaminated", "item_ids", "overlaps"
    )


def packing_layout(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each document piece's position in a packed sequence and its token ID checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data, "documents"), tokenizer_path(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
