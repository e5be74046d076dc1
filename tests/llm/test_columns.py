"""Tests for the shared tokenization, span masking and running sum helpers."""

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import create_df, collect_dicts
from tests.llm.corpus import split_words
from tickloom.llm.columns import mask_spans, running_sum
from tickloom.llm.words import WHITESPACE_TABLE, TokenizedTexts, chunk_slices

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00é😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_ids_map_one_to_one_to_distinct_words(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in tokenized.spellings().to_pylist()] == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    word_ids = tokenized.names().tolist()
    assert len(set(word_ids)) == len(set(expected)) == len(set(zip(word_ids, expected)))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_chunks_cover_every_text_exactly_once(texts, chunk_size):
    chunks = chunk_slices(pa.array(texts, pa.string()), chunk_size, max_rows=3)
    assert [text for chunk in chunks for text in texts[chunk]] == texts


def test_running_sum_handles_varying_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 7, 8, 9, 64, 65)]
    df = create_df(spark, [[values] for values in arrays], "values array<long>")
    sums = collect_dicts(df.select(running_sum(col("values")).alias("sums")))
    assert [row["sums"] for row in sums] == [
        list(itertools.accumulate(values)) for values in arrays
    ]


def test_mask_spans_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [("a", 1, 6), ("b", 2, 3), ("c", 5, 7), ("d", 7, 8)]
    df = create_df(
        spark,
        [("😀1234567\ufeffé", spans), (None, []), ("same", [])],
        "text string, spans array<struct<kind:string,start:int,end:int>>",
    )
    masked = collect_dicts(
        df.select(mask_spans(col("text"), col("spans")).alias("text"))
    )
    assert [row["text"] for row in masked] == ["😀[A][D]\ufeffé", None, "same"]
