"""Tests for the FM-index and contamination detection against brute-force reference searches."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_in_row_order, generate_text
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.fm_index import FMIndex, build_suffix_array
from tickloom.llm.queries import contamination_report
from tickloom.llm.tables import CORPUS_SCHEMAS

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:25])),
    (2, "Short, ITEM é!"),
    (3, "again " * 20),
    (None, "nameless item"),
    (4, None),
    (5, " ... "),
]


def extract_words(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return tuple(words)


def compute_expected_hits(text, items):
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = extract_words(item_text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[words[start : start + 13]].add(item_id)
    words, hit_positions, item_ids = extract_words(text), set(), set()
    for length in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(words) - length + 1):
            if (ngram := words[start : start + length]) in ids_by_ngram:
                hit_positions |= set(range(start, start + length))
                item_ids |= ids_by_ngram[ngram]
    return (
        words,
        hit_positions,
        sorted(str(matched_id) for matched_id in item_ids - {None}),
    )


def create_benchmark_df(spark, items):
    return create_df(spark, items, CORPUS_SCHEMAS["benchmark"])


SYMBOLS_STRATEGY = st.lists(st.integers(1, 3), max_size=150)


@settings(deadline=None)
@given(SYMBOLS_STRATEGY, st.integers(1, 3))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    SYMBOLS_STRATEGY, st.lists(st.sampled_from([-1, 1, 2, 3]), min_size=1, max_size=5)
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    text = [3, *symbols]
    lengths = np.array([len(pattern)])
    index = FMIndex(np.array(text), sample_every=5)
    (low,), (high,) = index.search(np.array(pattern), lengths, lengths)
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    question_words = QUESTION.split()
    texts = [
        QUESTION.replace(" ", ", ").replace("k", "K"),
        " ".join(question_words[:12]),
        " ".join(question_words[12:24]),
        f"{generate_text(1, 247)} | {' '.join(question_words[:13])}",
        f"{generate_text(2, 248)} | {' '.join(question_words[:13])}",
        "a short item é, a short item É and a nameless item",
        "again " * 500,
    ]
    docs = create_documents_df(
        spark, corpus.make_document_rows(texts) + corpus.EDGE_CASE_ROWS
    )
    result = collect_in_row_order(
        find_contamination(docs, create_benchmark_df(spark, BENCHMARK_ITEMS), **sizes)
    )
    assert [row["row"] for row in result if row["contaminated"]] == [0, 3, 5, 6]
    assert len(result) == docs.count()
    for row in result:
        words, hit_positions, item_ids = compute_expected_hits(
            row["text"], BENCHMARK_ITEMS
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert list(extract_words(row["clean_text"])) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        )
        .toArrow()
        .num_rows
        == 0
    )
    docs = create_documents_df(spark, corpus.make_document_rows([QUESTION, None]))
    result = collect_in_row_order(
        find_contamination(docs, create_benchmark_df(spark, []))
    )
    assert [(row["n_words"], row["clean_text"]) for row in result] == [
        (30, QUESTION),
        (0, None),
    ]


def test_contamination_report_on_sample_corpus(spark):
    items = [
        (item["item_id"], item["text"])
        for item in corpus.read_sample_table("benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"] for doc in corpus.read_sample_table("documents")
    }
    report = collect_dicts(contamination_report(spark, corpus.get_sample_corpus_dir()))
    assert len(report) == len(texts) and any(row["contaminated"] for row in report)
    for row in report:
        words, hit_positions, item_ids = compute_expected_hits(
            texts[row["doc_id"]], items
        )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected = [
            len(words),
            len(hit_positions),
            len(item_ids),
            corpus.sha256(",".join(item_ids)),
            is_contaminated,
        ]
        assert list(row.values())[1:] == expected
