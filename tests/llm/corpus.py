"""Small test corpora and helpers. All texts are synthetic."""

import hashlib
import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df
from tickloom.llm.tables import CORPUS_SCHEMAS

_SYLLABLES = "ka lo mi ne su ra te vi do pa gu zé".split()
VOCABULARY = _SYLLABLES + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "_ __ a block bucket cleared component copy count digest group key node order pieces range "
    "size start trusted variant weight words"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate text with the Zipf-like word frequencies of natural language."""
    weights = [1 / (rank + 5) for rank in range(len(VOCABULARY))]
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, weights, k=num_words))


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of `text`."""
    return hashlib.sha256(text.encode()).hexdigest()


# Nulls in every column, blank and very long texts, a duplicate row, and duplicate and null IDs.
EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "web", 0),
    (9003, " \t\r\n", "en", "", 4),
    (9004, "\ufeff😀 naïve\u00a0Ünïcode\x00 \u2028", None, "web", None),
    (9005, generate_text("long", 60_000), "en", "books", 1),
    (9006, "x" * 300_000, "en", None, 300_000),
    (9007, generate_text("twice", 80), "en", "web", 7),
    (9007, generate_text("twice", 80), "en", "web", 7),
    (9007, generate_text("same id", 70), "de", "web", 7),
    (None, generate_text("no id", 60), "en", "web", 5),
    (None, generate_text("no id either", 65), "en", "books", 5),
    (-(2**63), "one", "en", "web", 3),
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with a `row` index column and the `CONFLICTING_COLUMNS`."""
    indexed_rows = [(*row, i) for i, row in enumerate(rows)]
    docs = create_df(spark, indexed_rows, f"{CORPUS_SCHEMAS['documents']}, row int")
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_in_row_order(df: DataFrame) -> list[dict]:
    """Collect an operator's output in `row` order and assert `CONFLICTING_COLUMNS` are unchanged.

    The operator's input must come from `create_documents_df`.
    """
    rows = df.toArrow().sort_by("row").to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def get_sample_corpus_dir(scale: str = "sf0.001") -> str:
    """Return the directory of a sample corpus. The default scale has 200 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample corpus table as a list of dictionaries."""
    return pq.read_table(f"{get_sample_corpus_dir(scale)}/{name}.parquet").to_pylist()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
