"""Test reports that have a SQL equivalent against DuckDB results for the same input files."""

import duckdb
import pytest

from tests.builders import create_df
from tests.compare import assert_same_table
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tickloom.llm import queries
from tickloom.llm.tables import CORPUS_SCHEMAS, read_corpus

REPORTS = [
    (queries.contamination_report, queries.CONTAMINATION_REPORT_SQL, "n_hit"),
    (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "n_removed"),
]


@pytest.fixture(scope="module")
def recorded_corpus():
    return corpus.get_sample_corpus_dir("sf0.01")


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd")
    benchmark_rows = [
        (10, generate_text("twice", 20)),
        (9, generate_text("twice", 5)),
        (9, "ONE!"),
        (3, None),
        (4, " ?"),
    ]
    for name, rows in {
        "documents": corpus.EDGE_CASE_ROWS,
        "benchmark": benchmark_rows + benchmark_rows,
    }.items():
        create_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["recorded_corpus", "odd_corpus"])
@pytest.mark.parametrize(
    ("report", "sql", "finds"), REPORTS, ids=["contamination", "repeats"]
)
def test_report_matches_reference_sql(spark, request, tables, report, sql, finds):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, read_corpus(spark, corpus_dir, name).toArrow())
        expected = connection.sql(sql).to_arrow_table()
    assert any(expected[finds].to_pylist())
    assert_same_table(report(spark, corpus_dir).toArrow(), expected)
