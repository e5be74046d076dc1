"""Predefined reports on a corpus directory. Each takes `(spark, data_dir)`."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tickloom.llm import mixing, personal_data, secret_scan
from tickloom.llm.columns import empty_if_null
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.near_duplicates import near_duplicate_classes
from tickloom.llm.quality import score_quality
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.tables import read_corpus
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labeled as high quality and not labeled as toxic."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    clustered_docs = near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("class_id"))
    return clustered_docs.select("doc_id", "class_id", is_canonical.alias("keep"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold, and whether to keep it."""
    scored_docs = score_quality(
        read_corpus(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id", "lang", "n_words", "perplexity", "max_perplexity", "keep"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base-kind span counts and digest, and all spans sorted by kind."""
    annotated_docs = personal_data.find_personal_data(
        read_corpus(spark, data_dir, "documents")
    )
    kinds = [recognizer.kind for recognizer in personal_data.RECOGNIZERS]
    num_base_kinds = len(personal_data.BASE_RECOGNIZERS)
    return _span_report(
        annotated_docs, "personal_spans", kinds, num_base_kinds, order=("rank", "start")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: base-kind span counts and digest, and all spans by offset."""
    annotated_docs = secret_scan.find_secrets(read_corpus(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    num_base_kinds = len(secret_scan.BASE_RULES)
    return _span_report(
        annotated_docs, "secret_spans", kinds, num_base_kinds, order=("start", "rank")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    sizes = mixing.document_sizes(read_corpus(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(SOURCE_WEIGHTS))
    sampled_counts = mixing.with_sampled_word_counts(sizes, targets)
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, matched items and contamination flag."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_CASE_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_LOWER_CASE_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_LOWER_CASE_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark),
phrases AS (
    SELECT item, size, words[place] AS word,
           array_to_string(words[place:place + size - 1], ' ') || ' ' AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) || ' ' AS passage
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc, item, unnest(range(place, place + size)) AS hit
    FROM passages JOIN phrases USING (word) WHERE starts_with(passage, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, and rule-based or model-based verdict."""
    classified_pages = classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    score_cols = "log_ratio", "block_probability"
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", *score_cols
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and repeated word counts, and a digest of the remaining text."""
    cleaned_docs = remove_repeats(read_corpus(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(empty_if_null("kept_text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT doc, place, word,
           bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM passages))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc, doc_id FROM texts) LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id"""


def _span_report(
    docs: DataFrame,
    spans_col: str,
    kinds: Sequence[str],
    num_base_kinds: int,
    order: tuple[str, str],
) -> DataFrame:
    """Format spans as `kind:start:end`, with counts and a digest for the first `num_base_kinds`."""

    def to_sortable_struct(span: Column) -> Column:
        sort_keys = {
            "rank": array_position(lit(kinds), span["kind"]),
            "start": span["start"],
        }
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_keys[name].alias(name) for name in order), label.alias("label")
        )

    def filter_by_rank(min_rank: int, max_rank: int) -> Column:
        return F.filter("spans", lambda span: span["rank"].between(min_rank, max_rank))

    counts = (
        size(filter_by_rank(rank, rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(kinds[:num_base_kinds], 1)
    )
    sorted_spans = docs.select(
        "doc_id", sort_array(transform(spans_col, to_sortable_struct)).alias("spans")
    )
    return sorted_spans.select(
        "doc_id",
        *counts,
        sha2(array_join(filter_by_rank(1, num_base_kinds)["label"], ","), 256).alias(
            "base_sha256"
        ),
        array_join("spans.label", ",").alias("spans"),
    )
