"""Approximate near-duplicate groups, for statistics that should count a duplicated text once.

Texts whose MinHash signatures match in a band share an LSH bucket. Unlike the clusters used for
deduplication, these groups are unverified and also include short texts with a few changed words.
A group extends at most two hops from a large bucket, so false positives cannot form long chains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from tickloom.llm.probminhash import band_keys, compute_signatures
from tickloom.llm.shingles import shingle_bags
from tickloom.llm.tables import stored, workspace
from tickloom.llm.words import chunk_slices
from tickloom.scratch import broadcast_if_small

# These LSH settings give a false negative rate of about 2 in 10,000 at similarity 0.8.
_SHINGLE_WORDS, _BANDS, _ROWS = 3, 16, 4


def find_near_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Assign a `group` to each `node` with near duplicates. A node's rows must share one `text`."""
    with workspace(texts.sparkSession, "copy-groups") as materialize:
        node_buckets = texts.select("node", "text").mapInArrow(
            _compute_signature_batches, "node long, buckets array<long>"
        )
        nodes = materialize(node_buckets.distinct())
        members = nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = materialize(
            members.groupBy("bucket").count().filter("count > 1")
        )
        members = materialize(
            members.join(broadcast_if_small(shared_buckets), "bucket")
        )

        # Label each node with its largest bucket, then take the maximum label among its neighbours.
        max_label = F.max("choice").alias("choice")
        node_labels = members.groupBy("node").agg(
            F.max(struct("count", "bucket")).alias("choice")
        )
        bucket_labels = materialize(
            members.join(node_labels, "node").groupBy("bucket").agg(max_label)
        )
        assignments = (
            members.join(broadcast_if_small(bucket_labels), "bucket")
            .groupBy("node")
            .agg(max_label)
        )
        return stored(assignments.select("node", col("choice.bucket").alias("group")))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], 2**18, max_rows=256):
            bags = shingle_bags(batch["text"][chunk], _SHINGLE_WORDS)
            keys = band_keys(compute_signatures(bags, _BANDS * _ROWS), _BANDS)
            offsets = np.arange(len(bags) + 1, dtype=np.int32) * _BANDS
            buckets = pa.ListArray.from_arrays(offsets, keys.ravel())
            yield pa.record_batch({"node": batch["node"][chunk], "buckets": buckets})
