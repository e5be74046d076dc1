"""Score documents against an n-gram model that is too large to broadcast.

Scoring is a hash join. N-grams that a task cannot resolve from its `WeightLookup` are sharded by
key, like the model. Each shard sums the weights per document, and a second shuffle combines the
partial sums. One row per n-gram would shuffle several times the corpus size, so n-grams are packed
into compressed payloads: one per shard and *block* of documents. To handle skew, heavily loaded
shards are split across several partitions, identified by the `lane` column.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.llm.kneser_ney import LanguageModel
from tickloom.llm.lookup import WeightLookup, build_lookup, split_model, sum_by_key
from tickloom.llm.ngrams import WEIGHT_UNIT, ngrams, suffix_keys, encode_tokens
from tickloom.llm.parcels import pack, unpack
from tickloom.llm.passes import PassSpec, run_in_passes
from tickloom.llm.spelling import SpellingModel
from tickloom.llm.tables import (
    limit_batch_rows,
    select_with_document_key,
    shuffle_partitions,
    stored,
)
from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    chunk_slices,
    run_starts,
)

_PAYLOAD_SCHEMA = "shard int, block long, parcel binary"
# Sentinel block ID for model payloads, which sorts before all document blocks.
_MODEL_BLOCK_ID = -1
# Sentinel shard ID for the manifest, the payload that lists a block's documents.
_MANIFEST_SHARD_ID = -1
_BLOCK_BYTES = 6 * 2**20
_MAX_LOOKUP_ENTRIES = 2**20
_SHARD_ENTRIES = 2 * 2**20
_PREFERRED_SHARDS = 256
_MODEL_BATCHES_PER_BLOCK = 64
_LOAD_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class ShardedModel:
    """A `LanguageModel` with weights split into a `lookup` and sharded payloads (`parcels`)."""

    order: int
    spelling: SpellingModel
    floor: float
    lookup: WeightLookup
    parcels: DataFrame
    shards: int


def shard_model(
    model: LanguageModel, held_entries: int = _MAX_LOOKUP_ENTRIES
) -> ShardedModel:
    """Shard `model` once for all scoring passes. Its source tables are not needed afterwards."""
    local_weights, remaining_weights, num_entries = split_model(
        model.weights, held_entries
    )
    num_partitions = shuffle_partitions(remaining_weights.sparkSession)
    num_shards = max(
        math.ceil(num_entries / _SHARD_ENTRIES), min(num_partitions, _PREFERRED_SHARDS)
    )
    with limit_batch_rows(remaining_weights.sparkSession):
        payloads = stored(
            remaining_weights.mapInArrow(
                partial(_partition_model, num_shards), _PAYLOAD_SCHEMA
            )
        )
    lookup = build_lookup(local_weights, payloads, num_entries)
    return ShardedModel(
        model.order, model.spelling, model.floor, lookup, payloads, num_shards
    )


def log_perplexities(
    docs: DataFrame,
    model: LanguageModel | ShardedModel,
    *passthrough_cols: str,
    passes: int = 1,
    held_entries: int = _MAX_LOOKUP_ENTRIES,
) -> DataFrame:
    """Return each row's document key, `passthrough_cols`, `n_words` and `log_perplexity`.

    Log-perplexity is the negative mean log-probability of the words and the end token; a null text
    has only the end token. `passes` sets the number of scoring passes. If the model is not yet
    sharded, `held_entries` caps the entries in each task's lookup. Neither affects the result.
    """
    if isinstance(model, LanguageModel):
        model = shard_model(model, held_entries)
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_shards = model.shards
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(model.lookup)
    request_fn = partial(
        _build_lookup_requests,
        model.order,
        model.spelling,
        broadcast_lookup,
        num_shards,
    )
    keyed_docs = select_with_document_key(docs, *passthrough_cols, "text")

    def build_requests(part: DataFrame) -> DataFrame:
        # Sort within partitions so that a retried task produces the same blocks.
        indexed_docs = part.sortWithinPartitions(*keyed_docs.columns[:-1])
        indexed_docs = indexed_docs.withColumn("block", monotonically_increasing_id())
        return indexed_docs.mapInArrow(request_fn, _PAYLOAD_SCHEMA)

    first_partition, num_replicas = _assign_partition_ranges(
        build_requests(keyed_docs.sample(_LOAD_SAMPLE_FRACTION, seed=0)),
        num_shards,
        num_partitions,
    )
    replica_partitions = explode(
        sequence(first_partition, first_partition + num_replicas - 1)
    )
    replicated_model = model.parcels.withColumn("lane", replica_partitions)
    schema = keyed_docs.drop("text").schema.add("n_words", "long").add("weight", "long")

    def score_pass(pass_spec: PassSpec) -> DataFrame:
        responses = (
            build_requests(keyed_docs.filter(pass_spec.takes(xxhash64("doc_id"))))
            .withColumn("lane", first_partition + pmod(F.hash("block"), num_replicas))
            .unionByName(replicated_model)
            .repartitionById(max(num_partitions, num_shards), "lane")
            .sortWithinPartitions("lane", "shard", "block")
            .mapInArrow(
                _resolve_lookup_requests, "block long, is_roster boolean, parcel binary"
            )
        )
        return responses.groupBy("block").applyInArrow(_sum_shard_weights, schema)

    totals = run_in_passes(score_pass, passes, stored)
    mean_log_prob = col("weight") * WEIGHT_UNIT / (col("n_words") + 1) + model.floor
    return totals.withColumn("log_perplexity", -mean_log_prob).drop("weight")


def _assign_partition_ranges(
    sampled_requests: DataFrame, num_shards: int, num_partitions: int
) -> tuple[Column, Column]:
    """Return each shard's first partition and partition count. The sample only balances load."""
    load = np.zeros(num_shards)
    sizes = (
        sampled_requests.filter(col("shard") != _MANIFEST_SHARD_ID)
        .groupBy("shard")
        .agg(F.sum(length("parcel")))
    )
    for shard, size in sizes.collect():
        load[shard] = size
    offsets = counts_to_offsets(
        np.maximum(1, np.rint(num_partitions * load / max(1, load.sum()))).astype(int)
    )
    offsets_col = from_json(lit(str(offsets.tolist())), "array<int>")
    shard = col("shard")
    first_partition = when(shard == _MANIFEST_SHARD_ID, 0).otherwise(offsets_col[shard])
    return first_partition, when(shard == _MANIFEST_SHARD_ID, num_partitions).otherwise(
        offsets_col[shard + 1] - offsets_col[shard]
    )


def _pack_by_shard(
    num_shards: int, block_id: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack n-gram keys and their values into one payload per shard."""
    sort_order = np.argsort(keys)
    shard_ids = (keys[sort_order] % num_shards).astype(np.min_scalar_type(num_shards))
    by_shard = np.argsort(shard_ids, kind="stable")
    shard_ids, sort_order = shard_ids[by_shard], sort_order[by_shard]
    starts = run_starts(shard_ids)
    payloads = [
        pack(keys[indices], values[indices])
        for indices in np.split(sort_order, starts[1:])
    ]
    return _build_payload_batch(shard_ids[starts].tolist(), block_id, payloads)


def _build_payload_batch(
    shard_ids: list[int], block_id: int, payloads: list[bytes]
) -> pa.RecordBatch:
    id_columns = {
        "shard": pa.array(shard_ids, pa.int32()),
        "block": np.full(len(payloads), block_id),
    }
    return pa.record_batch(id_columns | {"parcel": pa.array(payloads, pa.binary())})


def _partition_model(
    num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _MODEL_BATCHES_PER_BLOCK)):
        entries = pa.Table.from_batches(chunk)
        yield _pack_by_shard(
            num_shards,
            _MODEL_BLOCK_ID,
            entries["key"].to_numpy(),
            entries["weight"].to_numpy(),
        )


def _score_locally(
    order: int,
    spelling: SpellingModel,
    lookup: WeightLookup,
    texts: pa.Array,
    part: slice,
) -> tuple:
    """Return word counts, partial weights, unresolved keys and their text indices for `part`."""
    words = TokenizedTexts(texts[part], WHITESPACE_TABLE)
    word_tokens = encode_tokens(words)
    sizes = words.counts + 2
    totals = words.totals(spelling.weights(words, word_tokens)) + spelling.mark
    doc_indices = np.repeat(np.arange(part.start, part.stop), sizes)
    requests = []
    for keys in suffix_keys(ngrams(word_tokens, words.counts, order)):
        weights, unresolved = lookup.answer(keys)
        totals += np.add.reduceat(weights, counts_to_offsets(sizes)[:-1])
        requests.append((keys[unresolved], doc_indices[unresolved]))
    return words.counts, totals, *map(np.concatenate, zip(*requests))


def _build_lookup_requests(
    order: int,
    spelling: SpellingModel,
    lookup: Broadcast,
    num_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's unresolved n-grams with their document indices, then its manifest."""
    for batch in batches:
        for block_slice in chunk_slices(
            batch["text"], _BLOCK_BYTES, max_rows=len(batch)
        ):
            docs = batch[block_slice]
            block_id = batch["block"][block_slice.start].as_py()
            score_chunk = partial(
                _score_locally, order, spelling, lookup.value, docs["text"]
            )
            chunk_results = map(score_chunk, chunk_slices(docs["text"]))
            n_words, weights, keys, doc_indices = map(
                np.concatenate, zip(*chunk_results)
            )
            if len(keys):
                yield _pack_by_shard(num_shards, block_id, keys, doc_indices)

            manifest = docs.drop_columns(["text", "block"])
            manifest = manifest.append_column("n_words", pa.array(n_words))
            manifest = manifest.append_column("weight", pa.array(weights))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, manifest.schema) as writer:
                writer.write_batch(manifest)
            yield _build_payload_batch(
                [_MANIFEST_SHARD_ID], block_id, [sink.getvalue().to_pybytes()]
            )


def _resolve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the n-gram weights per document for each request. Manifests pass through unchanged."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, shard), shard_rows in itertools.groupby(rows, itemgetter("lane", "shard")):
        entries, table = [], None
        for row in shard_rows:
            payload = row["parcel"]
            if row["block"] == _MODEL_BLOCK_ID:
                entries.append(unpack(payload))
                continue
            if shard != _MANIFEST_SHARD_ID:
                table = table or _ShardTable(entries)
                payload = table.sums(*unpack(payload))
            response = {
                "block": [row["block"]],
                "is_roster": [shard == _MANIFEST_SHARD_ID],
                "parcel": [payload],
            }
            yield pa.record_batch(response)


class _ShardTable:
    """The weights of one shard, sorted by key."""

    def __init__(self, entries: list[tuple[np.ndarray, np.ndarray]]):
        # A zero-weight sentinel with the maximum key keeps binary search results in bounds.
        columns = map(np.concatenate, zip(*entries, ([2**63 - 1], [0])))
        self._keys, self._weights = sum_by_key(*columns)

    def sums(self, keys: np.ndarray, doc_indices: np.ndarray) -> bytes:
        """Return a payload with the sum of each document's n-gram weights."""
        positions = np.searchsorted(self._keys, keys)
        weights = np.where(self._keys[positions] == keys, self._weights[positions], 0)
        totals = np.bincount(doc_indices, weights).astype(np.int64)
        unique_doc_indices = np.flatnonzero(np.bincount(doc_indices))
        return pack(unique_doc_indices, totals[unique_doc_indices])


def _sum_shard_weights(answers: pa.Table) -> pa.Table:
    """Return a block's manifest with the partial sums from all shards added to its weights."""
    is_manifest = answers["is_roster"].to_numpy()
    manifest = pa.ipc.open_stream(
        answers["parcel"].filter(is_manifest)[0].as_py()
    ).read_all()
    weights = manifest["weight"].to_numpy().copy()
    for payload in answers["parcel"].filter(~is_manifest).to_pylist():
        doc_indices, partial_sums = unpack(payload)
        weights[doc_indices] += partial_sums
    return manifest.drop_columns("weight").append_column("weight", pa.array(weights))
