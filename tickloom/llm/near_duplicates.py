"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts are deduplicated into one *node*, and nodes whose signatures match in a band share a
*bucket*. Clusters are the connected components of all pairs that share a bucket and meet the
similarity threshold. Buckets are never expanded into all pairs, and no matching pair is lost:

1. Verify each bucket member against the bucket's most representative member, its *pivot*. This
   takes linear time and merges a group of near duplicates of any size into one cluster.
2. In buckets that still span several clusters, compute each text's overlap ratio (`share`): the
   fraction of its shingles found in any other cluster. This is an upper bound on its similarity to
   them, so texts that have only boilerplate in common are pruned in linear time.
3. Compare the remaining texts exactly, one pair of blocks at a time. Each task returns only the
   edges that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.columns import hash_text, empty_if_null
from tickloom.llm.components import find_connected_components, relabel_nodes
from tickloom.llm.probminhash import (
    band_keys,
    compute_signatures,
    similarity,
    similarity_upper_bound,
)
from tickloom.llm.shingles import shingle_bags
from tickloom.llm.tables import Materializer, join_lookup, unused_column_name, workspace
from tickloom.llm.words import chunk_slices
from tickloom.scratch import broadcast_if_small, materialize

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9
_TEXT_OVERHEAD_BYTES = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. By default
    that is 6 in 100,000 at the threshold and 3 in 10 million at 0.85. `block_bytes` limits how much
    data one task compares and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_bytes: int = 2**20


def near_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `class_id` (the lowest `doc_id` in each row's cluster) and `class_size` (its row count).

    Texts are count-weighted bags of word shingles (see `shingle_bags`), and match when their
    probability Jaccard similarity meets the threshold. Clustering is transitive. Null, empty and
    blank texts form one cluster. Repeated rows count as duplicates. Rows with a null or duplicate
    id are clustered by their own text; a cluster with only null ids has a null `class_id`.
    """
    clusters = _classes_by_text(docs, matching).select(
        "digest", "class_id", "class_size"
    )
    return join_lookup(docs, clusters, digest=_text_digest())


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` cluster, choosing the lowest `doc_id`."""
    representatives = _classes_by_text(docs, matching).filter("leads")
    key_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, _row_key(col("doc_id"), _text_digest()))
    representative_keys = representatives.select(
        _row_key(col("class_id"), col("digest")).alias(key_col)
    )
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return (
        keyed_docs.join(representative_keys, key_col, "semi")
        .withColumn(key_col, row_num)
        .filter(col(key_col) == 1)
        .drop(key_col)
    )


def _text_digest() -> Column:
    return hash_text(empty_if_null("text"))


def _row_key(doc_id: Column, text_digest: Column) -> Column:
    return struct(doc_id.alias("doc_id"), text_digest.alias("digest"))


def _classes_by_text(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return `digest`, `class_id`, `class_size` and `leads` for each distinct text.

    `leads` flags the representative of each cluster.
    """
    with workspace(docs.sparkSession, "near-duplicates") as store:
        nodes = store(_build_nodes(docs, matching))
        members = nodes.select("node", explode("buckets").alias("bucket"))
        candidate_buckets = store(members.groupBy("bucket").count().filter("count > 1"))
        members = store(members.join(broadcast_if_small(candidate_buckets), "bucket"))
        texts = store(_candidate_texts(docs, nodes, members))

        non_pivots = _with_pivots(members, texts, store)
        labels = find_connected_components(
            store(_verify_pivot_edges(non_pivots, texts, matching)), store
        )

        remaining = non_pivots.filter("count > 2").select(
            "bucket", "node", col("node").alias("component")
        )
        remaining = store(relabel_nodes(remaining, "component", labels))
        component_edges = store(
            _find_component_edges(remaining, texts, matching, store)
        )
        nodes = relabel_nodes(
            nodes.withColumn("component", col("node")), "component", labels
        )
        nodes = relabel_nodes(
            nodes, "component", find_connected_components(component_edges, store)
        )
        nodes = store(nodes.drop("buckets"))

        representative = min_by("node", struct(isnull("doc_id"), "doc_id", "digest"))
        clusters = nodes.groupBy("component").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            representative.alias("leader"),
        )
        is_representative = (col("node") == col("leader")).alias("leads")
        joined = nodes.join(store(clusters), "component")
        return materialize(
            joined.select("digest", "class_id", "class_size", is_representative)
        )


def _build_nodes(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return a `node` id, lowest `doc_id`, row count (`copies`) and `buckets` per distinct text."""

    @arrow_udf("array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        keys = []
        for chunk in chunk_slices(texts, 2**18, max_rows=256):
            bags = shingle_bags(texts[chunk], matching.shingle_words)
            keys.append(
                band_keys(
                    compute_signatures(bags, matching.bands * matching.rows),
                    matching.bands,
                )
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * matching.bands
        return pa.ListArray.from_arrays(offsets, np.concatenate(keys).ravel())

    hashed_docs = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        compute_buckets("text").alias("buckets"),
    )
    distinct_texts = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the `text` and total bucket size (`company`) of each node that shares a bucket."""
    bucket_totals = members.groupBy("node").agg(F.sum("count").alias("company"))
    join_key = _row_key(col("doc_id"), col("digest")).alias("key")
    candidates = broadcast_if_small(
        nodes.join(bucket_totals, "node").select(join_key, "node", "company")
    )
    texts = docs.select(
        _row_key(col("doc_id"), _text_digest()).alias("key"),
        empty_if_null("text").alias("text"),
    )
    matched_texts = texts.join(candidates, "key").drop("key").dropDuplicates(["node"])
    return matched_texts.withColumn(
        "bytes", octet_length("text") + _TEXT_OVERHEAD_BYTES
    )


def _with_pivots(
    members: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return non-pivot members with their bucket's `pivot`, the node with the highest `company`."""
    pivot = max_by("node", struct("company", "node")).alias("pivot")
    pivots = store(
        members.join(texts.drop("text"), "node").groupBy("bucket").agg(pivot)
    )
    return store(members.join(pivots, "bucket").filter("node != pivot"))


def _verify_pivot_edges(
    members: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return an edge (`a`, `b`) for each member-pivot pair that meets the similarity threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_join_element_wise(batch["text_a"], batch["text_b"], "")
            ):
                rows = batch[chunk]
                pair_texts = pa.concat_arrays([rows["text_a"], rows["text_b"]])
                bags = shingle_bags(pair_texts, matching.shingle_words)
                scores = np.array(
                    [similarity(bags, i, len(rows) + i) for i in range(len(rows))]
                )
                yield rows.select(["a", "b"]).filter(
                    scores >= matching.threshold - _TOLERANCE
                )

    endpoints = least("node", "pivot").alias("a"), greatest("node", "pivot").alias("b")
    pairs = members.select(*endpoints).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"text_{side}"), side
        )
    return pairs.mapInArrow(filter_similar_pairs, "a long, b long")


def _find_component_edges(
    members: DataFrame, texts: DataFrame, matching: MatchConfig, store: Materializer
) -> DataFrame:
    """Find edges (`a`, `b`) connecting all components that have similar texts in a common bucket."""
    multi_component_buckets = store(_multi_component_keys(members, "bucket"))
    members = store(members.join(multi_component_buckets, "bucket", "semi"))
    texts = store(texts.join(members.select("node", "component").distinct(), "node"))
    candidates = _shingle_overlap_ratios(texts, matching, store).filter(
        _meets_threshold(col("share"), matching)
    )
    texts = store(texts.join(candidates, "node"))
    members = store(members.join(texts.select("node", "bytes", "share"), "node"))
    tiles = _tiles(members, matching, store)

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_spanning_forest_edges(tile, matching)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    # Force a sort-merge join: tiles can far exceed Spark's size estimate and must not be broadcast.
    tiles_with_text = tiles.hint("merge").join(texts.select("node", "text"), "node")
    return tiles_with_text.groupBy("bucket", "low", "high").applyInArrow(
        compare_tile, "a long, b long"
    )


def _multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one `component`, flagged as `mixed`."""
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    return rows.groupBy(key).agg(spans_components).filter("mixed")


def _meets_threshold(score: Column, matching: MatchConfig) -> Column:
    return score >= matching.threshold - _TOLERANCE


def _shingle_overlap_ratios(
    texts: DataFrame, matching: MatchConfig, store: Materializer
) -> DataFrame:
    """Compute the weighted fraction (`share`) of each node's shingles found in other components."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                bags = shingle_bags(batch["text"][chunk], matching.shingle_words)
                node_rows = batch[chunk].drop_columns("text").take(bags.owners())
                shingle_rows = node_rows.append_column(
                    "name", pa.array(bags.names.view(np.int64))
                )
                yield shingle_rows.append_column("weight", pa.array(bags.weights()))

    shingles = texts.select("node", "component", "text").mapInArrow(
        explode_shingles, "node long, component long, name long, weight double"
    )
    shared_shingles = broadcast_if_small(store(_multi_component_keys(shingles, "name")))
    overlap = F.sum(when(col("mixed"), col("weight")).otherwise(0.0)).alias("share")
    return shingles.join(shared_shingles, "name", "left").groupBy("node").agg(overlap)


def _tiles(members: DataFrame, matching: MatchConfig, store: Materializer) -> DataFrame:
    """Partition buckets into blocks and replicate each member to its block pairs (`low`, `high`).

    Outer blocks are numbered first and are compared with every block. Inner blocks need no
    comparison with each other. They hold either the bucket's largest component or its `distant`
    texts, whichever has more bytes. Distant texts have overlap ratios too low for any two of them
    to meet the threshold.
    """
    overlap, size = col("share"), col("bytes")
    members = members.withColumn(
        "distant", ~_meets_threshold(overlap / (2 - overlap), matching)
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(size).alias("bytes"),
        F.sum(size * col("distant").cast("int")).alias("apart"),
    )
    inner_bytes = greatest(F.max(size), F.sum("apart"))
    layout = component_sizes.groupBy("bucket").agg(
        when(F.max(size) == inner_bytes, max_by("component", size)).alias("largest"),
        ceil((F.sum(size) - inner_bytes) / matching.block_bytes).alias("outer"),
        ceil(inner_bytes / matching.block_bytes).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = xxhash64("node")
    is_outer = coalesce(col("component") != col("largest"), ~col("distant"))
    block = when(is_outer, pmod(node_hash, num_outer)).otherwise(
        num_outer + pmod(node_hash, num_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
    )
    assignments = members.join(store(layout.filter(num_outer > 0)), "bucket").select(
        "bucket",
        "node",
        "component",
        block.alias("block"),
        explode(paired_blocks).alias("met"),
    )
    return assignments.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    ).drop("met")


def _spanning_forest_edges(
    tile: pa.Table, matching: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges for components with similar texts across a tile's two blocks."""
    bags = shingle_bags(tile["text"].combine_chunks(), matching.shingle_words)
    unique_hashes, shingle_indices = np.unique(bags.names, return_inverse=True)
    weights = bags.weights()
    min_similarity = matching.threshold - _TOLERANCE
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    in_high_block = block == tile["high"][0].as_py()
    for left in np.flatnonzero(block == tile["low"][0].as_py()):
        is_candidate = in_high_block & (component != component[left])
        if not is_candidate.any():
            continue
        left_weights = np.zeros(len(unique_hashes))
        left_weights[shingle_indices[bags.entries(left)]] = weights[bags.entries(left)]
        left_weights = left_weights[shingle_indices]
        overlaps = (
            np.add.reduceat(side, bags.bounds[:-1])
            for side in (left_weights, weights * (left_weights > 0))
        )
        for right in np.flatnonzero(
            is_candidate & (similarity_upper_bound(*overlaps) >= min_similarity)
        ):
            if (
                component[right] != component[left]
                and similarity(bags, left, right) >= min_similarity
            ):
                yield component[left], component[right]
                component[component == component[right]] = component[left]
