"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and searches it for the
benchmark n-grams. Documents are never shuffled. The benchmark is broadcast in blocks of a target
size, with one pass per block, and each pass merges its hits with those of the previous passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tickloom.llm.columns import SPANS_TYPE, remove_spans
from tickloom.llm.fm_index import FMIndex
from tickloom.llm.tables import unused_column_name
from tickloom.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    TokenizedTexts,
    interval_mask,
    group_into_lists,
    chunk_slices,
    concat_ranges,
    to_struct_array,
)
from tickloom.scratch import materialize

_HITS_TYPE = (
    f"struct<n_words:long,words:array<int>,spans:{SPANS_TYPE},items:array<string>>"
)
_ITEM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag n-gram overlap between `docs` (`text`) and `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items are
    matched by n-grams of `ngram_size` words, or in full if they are shorter. Adds these columns:

    * `n_words`, and `n_hit`, the number of words covered by a matching n-gram;
    * `item_ids`, the ids of the matching items, as sorted strings;
    * `hit_spans`, the merged spans of the matched words, and `clean_text`, the text without them;
    * `contaminated`, true if `n_hit` is positive and at least `min_hit_percent`% of `n_words`.

    Null and empty texts in either input have no words. Items with a null id produce hits but are
    omitted from `item_ids`. Items are deduplicated; duplicate documents each get the same result.
    """
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = items.dropna(subset="text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    hits_col_name = unused_column_name(docs)
    hits = col(hits_col_name)
    docs = docs.withColumn(hits_col_name, lit(None).cast(_HITS_TYPE))
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        docs = materialize(docs) if block_id else docs
        docs = docs.withColumn(
            hits_col_name, _merge_block_hits(block, hits, ngram_size, shard_bytes)
        )

    n_hit = size(hits["words"]).cast("long")
    output_columns = {
        "n_words": hits["n_words"],
        "n_hit": n_hit,
        "item_ids": hits["items"],
        "hit_spans": hits["spans"],
        "clean_text": remove_spans(col("text"), hits["spans"]),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= min_hit_percent * hits["n_words"]),
    }
    return docs.withColumns(output_columns).drop(hits_col_name)


def _merge_block_hits(
    block: DataFrame, prev_hits: Column, ngram_size: int, shard_bytes: int
) -> Column:
    """Search each text for one block of benchmark items and merge the hits into `prev_hits`."""
    broadcast_items = block.sparkSession.sparkContext.broadcast(block.toArrow())

    @arrow_udf(_HITS_TYPE)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        phrases = _BenchmarkPhrases(broadcast_items.value, ngram_size)
        for texts, hits in batches:
            shards = chunk_slices(texts, shard_bytes, max_rows=len(texts))
            yield pa.concat_arrays(
                [_compute_shard_hits(texts[s], hits[s], phrases) for s in shards]
            )

    # Mark the UDF nondeterministic so that filter pushdown on its result does not run it twice.
    return search.asNondeterministic()("text", prev_hits)


class _BenchmarkPhrases:
    """The n-grams of benchmark items, stored as index ranges into the items' words."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE)
        lengths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.words = words.spellings().dictionary_encode()
        self.ends = concat_ranges(words.bounds[:-1] + lengths, ngram_counts)
        self.lengths = np.repeat(lengths, ngram_counts)
        self.item_ids = (
            items["item_id"].combine_chunks().take(words.owners(self.ends - 1))
        )


def _find_phrase_matches(
    words: TokenizedTexts, phrases: _BenchmarkPhrases
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of the shard's matched words and the matching (text index, item id) pairs."""
    # Prefix each text with separator symbol 1 so that matches cannot cross text boundaries.
    encoded = words.spellings().dictionary_encode()
    index = FMIndex(np.insert(encoded.indices.to_numpy() + 2, words.bounds[:-1], 1))
    symbols = pc.add(
        pc.index_in(phrases.words.dictionary, encoded.dictionary), 2
    ).fill_null(-1)
    query_symbols = symbols.take(phrases.words.indices).to_numpy()
    low, high = index.search(query_symbols, phrases.ends, phrases.lengths)

    # Identical n-grams share a row range, so deduplicate them and locate each one once.
    matched_indices = np.flatnonzero(low < high)
    matches = np.stack((low, high - low, phrases.lengths))[:, matched_indices]
    (first_rows, counts, lengths), phrase_match_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_ids = np.repeat(np.arange(len(counts)), counts)
    positions = index.locate(concat_ranges(first_rows, counts))
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions) - 1
    )
    starts = positions - text_indices - 1

    text_matches = _drop_duplicates(
        pa.table({"match": match_ids, "owner": text_indices})
    )
    item_matches = _drop_duplicates(
        pa.table(
            {"match": phrase_match_ids, "item": phrases.item_ids.take(matched_indices)}
        )
    )
    pairs = text_matches.join(item_matches, "match", use_threads=False).select(
        ["owner", "item"]
    )
    return (
        interval_mask(starts, starts + lengths[match_ids], len(words)),
        pairs.drop_null(),
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _compute_shard_hits(
    texts: pa.Array, prev_hits: pa.StructArray, phrases: _BenchmarkPhrases
) -> pa.StructArray:
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TABLE)
    hit_mask, pairs = _find_phrase_matches(words, phrases)

    prev_words, prev_items = (
        pc.struct_field(prev_hits, name) for name in ("words", "items")
    )
    text_starts = words.bounds[pc.list_parent_indices(prev_words).to_numpy()]
    hit_mask[text_starts + prev_words.flatten().to_numpy()] = True
    prev_pairs = pa.table(
        [pc.list_parent_indices(prev_items), prev_items.flatten()], pairs.schema
    )
    pairs = _drop_duplicates(pa.concat_tables([pairs, prev_pairs]))
    pairs = pairs.sort_by([("owner", "ascending"), ("item", "ascending")])

    positions = np.flatnonzero(hit_mask)
    text_indices = words.owners(positions)
    offsets = pa.array(positions - words.bounds[text_indices], pa.int32())
    return to_struct_array(
        n_words=words.counts,
        words=group_into_lists(offsets, text_indices, len(texts)),
        spans=words.spans(hit_mask),
        items=group_into_lists(
            pairs["item"].combine_chunks(), pairs["owner"].to_numpy(), len(texts)
        ),
    )
