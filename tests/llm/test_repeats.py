"""Test repeated-passage removal against a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_dicts
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    collect_in_row_order,
    generate_text,
    split_words,
)
from tickloom.llm.queries import repeated_passages
from tickloom.llm.recompression import window_anchors
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.words import mix64


def compute_expected_retained_words(texts, window_size):
    tokenized = [split_words(text) for text in texts]
    windows_by_doc = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows_by_doc for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows_by_doc):
        starts = [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def make_texts_with_repeats():
    rng = random.Random(1)
    passage = generate_text("passage", 90).split()
    lengths = (34, 35, 36, 50)
    pairs = [
        f"{generate_text(n + variant, 40)} <{variant} {generate_text(n, n)} {variant}>"
        for n in lengths
        for variant in (1e3, 2e3)
    ]
    excerpts = [
        " ".join(passage[rng.randint(0, 30) : rng.randint(55, 90)]) for _ in range(20)
    ]
    periodic = [
        "echo " * 35,
        "again\t" * 36,
        "tick tock " * 40,
        "a b c " * 12,
        "a b c " * 13,
    ]
    binary = [" ".join(rng.choices("01", [9, 1], k=300)) for _ in range(5)]
    intra_doc_repeat = (
        f"{generate_text('within', 40)}\n\nand\n{generate_text('within', 40)}"
    )
    halves = [" ".join(passage[:20]), " ".join(passage[20:40])]
    return [*pairs, *excerpts, *periodic, *binary, intra_doc_repeat, *halves]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2, 3, 50]),
    st.sampled_from([1, 2, 7, 35]),
)
def test_identical_windows_have_same_anchor_regardless_of_context(
    seed, vocab_size, window_size
):
    rng = np.random.default_rng(seed)
    shared = rng.integers(vocab_size, size=window_size + 5)
    prefix, gap, suffix = (
        rng.integers(vocab_size, size=rng.integers(40)) for _ in range(3)
    )
    token_ids = np.concatenate((prefix, shared, gap, shared, suffix)).astype(np.uint64)
    anchor_hashes, occurrences = window_anchors(mix64(token_ids + seed), window_size)
    first_starts = len(prefix) + np.arange(6)
    second_starts = first_starts + len(shared) + len(gap)
    assert (anchor_hashes[first_starts] == anchor_hashes[second_starts]).all()
    assert (occurrences[first_starts] != occurrences[second_starts]).all()


def test_adjacent_windows_share_anchors():
    _, occurrences = window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 35)
    assert len(set(occurrences)) < 20_000 / 7


@pytest.mark.parametrize("window", [1, 4, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    rows = corpus.make_document_rows(make_texts_with_repeats()) + corpus.EDGE_CASE_ROWS
    result = collect_in_row_order(
        remove_repeats(create_documents_df(spark, rows), window)
    )
    for row, retained_words in zip(
        result,
        compute_expected_retained_words([row[1] for row in rows], window),
        strict=True,
    ):
        assert split_words(row["kept_text"]) == retained_words
        assert (
            row["n_words"]
            == len(split_words(row["text"]))
            == row["n_removed"] + len(retained_words)
        )
        assert row["n_removed"] or row["kept_text"] == row["text"]


def test_spans_use_code_point_offsets_and_whitespace_is_preserved(spark):
    docs_df = create_documents_df(
        spark, corpus.make_document_rows(["😀é\ta  b\nc", "a b"])
    )
    first_row = collect_in_row_order(remove_repeats(docs_df, 2))[0]
    assert (first_row["removed_spans"], first_row["kept_text"]) == (
        [{"start": 3, "end": 7}],
        "😀é\t\nc",
    )


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).toArrow().num_rows == 0


def test_report_matches_reference_on_sample_corpus(spark):
    docs = corpus.read_sample_table("documents")
    retained_words = compute_expected_retained_words([doc["text"] for doc in docs], 35)
    expected = {
        doc["doc_id"]: corpus.sha256(" ".join(words))
        for doc, words in zip(docs, retained_words)
    }
    report = collect_dicts(repeated_passages(spark, corpus.get_sample_corpus_dir()))
    assert {row["doc_id"]: row["kept_sha256"] for row in report} == expected
    assert any(row["n_removed"] for row in report)
