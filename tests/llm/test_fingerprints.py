"""Tests that the fingerprint collision rate approximates generalised Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_in_row_order, generate_text
from tickloom.llm.fingerprints import (
    compute_fingerprint,
    estimate_similarity,
    with_fingerprints,
)


def test_estimate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "a a a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a b c", "C\nB a"),
        ("a b c", "d e f"),
        ("a b c d", "c d e f"),
        (generate_text(1, 400), generate_text(2, 900)),
        (generate_text(1, 400), generate_text(1, 300)),
    ]
    fingerprints = (
        compute_fingerprint(col(column), samples=4_000) for column in ("x", "y")
    )
    for row in collect_dicts(
        create_df(spark, pairs, "x string, y string").withColumn(
            "near", estimate_similarity(*fingerprints)
        )
    ):
        x, y = (Counter(row[column].lower().split()) for column in ("x", "y"))
        assert row["near"] == pytest.approx(
            (x & y).total() / (x | y).total(), abs=0.025
        )


def test_fingerprint_depends_only_on_text(spark):
    docs = create_documents_df(spark, corpus.EDGE_CASE_ROWS)
    single_partition_rows, multi_partition_rows = (
        collect_in_row_order(with_fingerprints(docs.repartition(n))) for n in (1, 12)
    )
    fingerprints = [row["fingerprint"] for row in single_partition_rows]
    assert fingerprints == [row["fingerprint"] for row in multi_partition_rows]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[6] == fingerprints[7]
    )
    assert len(set(fingerprints)) == len(fingerprints) - 3 and {
        len(fp) for fp in fingerprints
    } == {512}


def test_fingerprint_does_not_truncate_long_text(spark):
    texts = [(generate_text(1, 50_000), generate_text(1, 50_000) + " end" * 50_000)]
    similarity = estimate_similarity(
        compute_fingerprint(col("x")), compute_fingerprint(col("y"))
    )
    assert (
        0.3
        < create_df(spark, texts, "x string, y string").select(similarity).first()[0]
        < 0.7
    )


def test_handles_null_fingerprint_and_empty_table(spark):
    similarity = estimate_similarity(lit(None).cast("string"), lit("00000000"))
    assert spark.range(1).select(similarity).first()[0] is None
    assert collect_dicts(with_fingerprints(create_documents_df(spark, []))) == []
