"""Remove every passage that occurs more than once in a corpus.

Recompression assigns each window of words an anchor symbol, and equal windows get the same anchor.
Two corpus-wide counts then identify the unique windows; all remaining windows are duplicates:

1. If an anchor occurs once, all of its windows are unique. This resolves most of the text while
   shuffling only about one row per ten words.
2. Windows with a shared anchor are verified using 128-bit fingerprints of all their words.

Both counts only look for keys that occur once, so even a passage found in a third of all documents
is partially aggregated within each task and never joined back on its hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, flatten

from tickloom.llm.columns import SPANS_TYPE, remove_spans
from tickloom.llm.recompression import window_anchors, window_fingerprints
from tickloom.llm.tables import (
    join_lookup,
    select_with_document_key,
    document_key,
    filter_unique_keys,
    stored,
    unused_column_name,
    expand_struct,
)
from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    interval_mask,
    chunk_slices,
    concat_ranges,
    run_starts,
    to_struct_array,
)

# A span of consecutive windows is packed into a long: first word index (high bits), length (low).
_SPAN_SHIFT = 32
_LOCATION_SCHEMA = "doc_id long, variant int, stretch long"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of words that also occurs elsewhere in `docs`.

    `docs` must have `doc_id` and `text`. Words are split on ASCII whitespace and compared exactly.
    All occurrences are removed, including those within a single document, and duplicates are
    detected on the original text. Adds `n_words`, `n_removed`, `removed_spans` and `kept_text`
    (the text with those spans removed).

    Null texts, empty texts and texts shorter than a window are unchanged. Identical rows count as
    duplicates of each other. Rows with a null or duplicate id are each evaluated on their own text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_with_document_key(docs, "text")
    anchors = texts.mapInArrow(
        partial(_emit_anchors, window), f"anchor long, {_LOCATION_SCHEMA}"
    )
    unique_anchor_spans = stored(_unique_spans(anchors, "anchor"))
    candidates = join_lookup(
        docs.select("doc_id", "text"), unique_anchor_spans, **document_key()
    )
    windows = select_with_document_key(candidates, "text", "cleared").mapInArrow(
        partial(_emit_candidate_windows, window),
        f"head long, tail long, {_LOCATION_SCHEMA}",
    )
    spans_col = unused_column_name(docs)
    unique_spans = (
        unique_anchor_spans.unionByName(_unique_spans(windows, "head", "tail"))
        .groupBy(*document_key())
        .agg(flatten(collect_list("cleared")).alias(spans_col))
    )

    @arrow_udf(f"n_words long, n_removed long, removed_spans {SPANS_TYPE}")
    def find_removals(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _compute_removals(window, texts[chunk], spans[chunk])
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_arrays(results)

    annotated = expand_struct(
        join_lookup(docs, unique_spans, **document_key()),
        find_removals("text", spans_col),
    ).drop(spans_col)
    return annotated.withColumn(
        "kept_text", remove_spans(col("text"), col("removed_spans"))
    )


def _unique_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Collect, for each document, the spans whose key occurs exactly once in the corpus."""
    unique = filter_unique_keys(spans, *key_cols)
    return unique.groupBy(*document_key()).agg(collect_list("stretch").alias("cleared"))


def _window_starts(words: TokenizedTexts, window: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))


def _candidate_starts(
    words: TokenizedTexts, window: int, unique_spans: pa.ListArray
) -> np.ndarray:
    offsets = np.repeat(
        words.bounds[:-1], unique_spans.value_lengths().fill_null(0).to_numpy()
    )
    first, length = np.divmod(unique_spans.flatten().to_numpy(), 2**_SPAN_SHIFT)
    starts = _window_starts(words, window)
    return starts[
        ~interval_mask(offsets + first, offsets + first + length, len(words))[starts]
    ]


def _location_columns(
    docs: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    length: np.ndarray | int,
) -> dict:
    doc_idx = words.owners(starts)
    spans = (starts - words.bounds[doc_idx]) << _SPAN_SHIFT | length
    return {name: docs[name].take(doc_idx) for name in ("doc_id", "variant")} | {
        "stretch": spans
    }


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], 2**19):
            yield batch[chunk], TokenizedTexts(batch["text"][chunk], WHITESPACE_TABLE)


def _emit_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each span of windows that share the same anchor occurrence."""
    for docs, words in _iter_tokenized_chunks(batches):
        starts = _window_starts(words, window)
        if len(starts):
            anchors, occurrences = window_anchors(words.names(), window)
            runs = run_starts(occurrences[starts])
            locations = _location_columns(
                docs, words, starts[runs], np.diff(runs, append=len(starts))
            )
            yield pa.record_batch(
                {"anchor": anchors[starts[runs]].view(np.int64), **locations}
            )


def _emit_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one fingerprint row for each window whose anchor is not unique."""
    for docs, words in _iter_tokenized_chunks(batches):
        starts = _candidate_starts(words, window, docs["cleared"])
        if len(starts):
            head, tail = (
                h[starts].view(np.int64)
                for h in window_fingerprints(words.names(), window)
            )
            yield pa.record_batch(
                {
                    "head": head,
                    "tail": tail,
                    **_location_columns(docs, words, starts, 1),
                }
            )


def _compute_removals(
    window: int, texts: pa.Array, unique_spans: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    starts = _candidate_starts(words, window, unique_spans)
    removed = interval_mask(starts, starts + window, len(words))
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.totals(removed),
        removed_spans=words.spans(removed),
    )
