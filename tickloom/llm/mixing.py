"""Mix the sources of a corpus according to target weights.

Each source's documents are concatenated and split into blocks with a fixed word count. Each output
shard samples how many blocks to take from each source. A source's n-th sampled slot is mapped to a
block by a per-epoch pseudorandom permutation, and the blocks are joined by index. Planning uses
only document sizes; the texts are joined once, at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import WORD_PATTERN, empty_if_null
from tickloom.llm.tables import (
    join_lookup,
    select_with_document_key,
    document_key,
    shuffle_partitions,
)
from tickloom.llm.words import concat_ranges
from tickloom.scratch import broadcast_if_small, materialize

_SHARDS_PER_DRAW = 32
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixLayout:
    """Output block and shard sizes, and the seed that controls all sampling."""

    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's document key, `source` and `size` in words. Null text has size 0."""
    size = regexp_count(empty_if_null("text"), lit(WORD_PATTERN)).cast("long")
    return materialize(select_with_document_key(docs, "source", size.alias("size")))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin for `source_targets`, sorting sources by code point, null last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return array(*map(lit, weights))[rank % len(weights)]


def source_targets(
    sizes: DataFrame, weight: Column, scale: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Allocate `scale` times the total word count, returning `source`, `source_size` and `target`.

    `weight` is an expression over `source` and `source_size`. Each target is capped at `max_epochs`
    times the source size, and the excess is redistributed by weight. Null is treated as a regular
    source. A null or non-positive weight gives a target of 0. The unpartitioned windows process
    only one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()

    # Water-filling: sources saturate in order of cap / weight. Each row assumes earlier sources are
    # capped and the rest split the remainder; the maximum estimate is the true words per weight.
    saturation_window = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "source"
    )
    capped_words = F.sum(cap).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = scale * F.sum("source_size").over(global_window) - coalesce(
        capped_words, lit(0)
    )
    remaining_weight = F.sum("weight").over(global_window) - coalesce(
        capped_weight, lit(0)
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    allocation = coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    return materialize(
        levels.select("source", "source_size", least(cap, allocation).alias("target"))
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Plan the mix as document segments, given `document_sizes` and `source_targets`.

    A segment spans `n_words` words from `first_word` in a document of `source`. It is placed at
    word offset `place` in block `position` of `shard`. `start` is the document's offset within its
    source, which distinguishes duplicate rows. Each source contributes its target, rounded to a
    whole word, sampled without replacement within each epoch. Only the last block of an epoch or
    target can be partial. Shards contain `shard_blocks` blocks, subject to rounding. The plan is
    independent of partitioning.
    """
    return _pieces(_with_start_offsets(sizes, layout.seed), targets, layout)


def with_sampled_word_counts(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Add `source_size`, `target` and the sampled word count (`taken`) to each row of `sizes`."""
    doc_offsets = materialize(_with_start_offsets(sizes, layout.seed))
    segments = _pieces(doc_offsets, targets, layout)
    sampled_counts = segments.groupBy("source", "start").agg(
        F.sum("n_words").alias("taken")
    )
    nonempty_docs = join_lookup(
        doc_offsets.filter("size > 0"),
        sampled_counts,
        source=col("source"),
        start=col("start"),
    )
    all_docs = nonempty_docs.unionByName(
        doc_offsets.filter("size = 0"), allowMissingColumns=True
    )
    all_docs = all_docs.fillna({"taken": 0}).drop("start")
    return join_lookup(all_docs, broadcast_if_small(targets), source=col("source"))


def with_piece_texts(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to each planned segment, preserving the whitespace after each word.

    Segments are collected separately for each duplicate row, which bounds each list by the size of
    one document.
    """
    segment_cols = [
        name for name in segments.columns if name not in ("variant", "start")
    ]
    join_key = struct(*document_key()).alias("key")
    segment_list = collect_list(struct(*segment_cols)).alias("pieces")
    segments_by_doc = (
        segments.groupBy(join_key, "source", "start")
        .agg(segment_list)
        .select("key", "pieces")
    )
    row_num = row_number().over(Window.partitionBy("key").orderBy("key"))
    texts = (
        select_with_document_key(docs, "text")
        .select(join_key, "text")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )

    def add_text(segment: Column) -> Column:
        words = F.slice("words", segment["first_word"] + 1, segment["n_words"])
        return segment.withField("text", array_join(words, ""))

    return (
        texts.join(segments_by_doc, "key")
        .withColumn("words", regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0))
        .select(inline(transform("pieces", add_text)))
    )


def assemble_blocks(segments: DataFrame, separator: str = "\n") -> DataFrame:
    """Combine segments into one row per block: `shard`, `position`, `source`, `doc_ids`, `text`."""
    sorted_segments = sort_array(collect_list(struct("place", "doc_id", "text")))
    return segments.groupBy("shard", "position", "source").agg(
        sorted_segments["doc_id"].alias("doc_ids"),
        array_join(sorted_segments["text"], separator).alias("text"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `0 .. size - 1` determined by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any size.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        return when(
            xxhash64(key, round_num, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_start_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each document's word offset within its source when ordered by hash.

    The prefix sum runs within hash ranges and then across them, avoiding skew from large sources.
    """
    range_bits = shuffle_partitions(sizes.sparkSession).bit_length() + 2
    df = sizes.withColumn("order", xxhash64(lit(seed), *document_key()))
    df = df.withColumn("range", shiftright("order", 64 - range_bits))

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    range_totals = df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    offset_expr = exclusive_prefix_sum(Window.partitionBy("source").orderBy("range"))
    range_offsets = broadcast_if_small(
        range_totals.select("source", "range", offset_expr.alias("origin"))
    )
    df = df.withColumn(
        "start",
        exclusive_prefix_sum(Window.partitionBy("source", "range").orderBy("order")),
    )
    df = join_lookup(df, range_offsets, source=col("source"), range=col("range"))
    return df.select(*sizes.columns, (col("origin") + col("start")).alias("start"))


def _pieces(doc_offsets: DataFrame, targets: DataFrame, layout: MixLayout) -> DataFrame:
    block_size = layout.block_words
    start = col("start")
    end = col("start") + col("size")
    blocks = explode(sequence(_div(start, block_size), _div(end - 1, block_size)))
    doc_blocks = doc_offsets.filter("size > 0").withColumn("block", blocks)
    join_key = struct("source", "block").alias("address")
    sampled_blocks = _sample_blocks(targets, layout).select(
        join_key, "shard", "position", "length"
    )

    block_start = col("block") * block_size
    segment_start = greatest(start, block_start)
    # Force a sort-merge join: Spark sizes the sample by its few source rows and would broadcast it.
    return (
        doc_blocks.select("*", join_key)
        .join(sampled_blocks.hint("merge"), "address")
        .select(
            "shard",
            "position",
            (segment_start - block_start).cast("int").alias("place"),
            "source",
            *document_key(),
            "start",
            (segment_start - start).cast("int").alias("first_word"),
            (least(end, block_start + col("length")) - segment_start)
            .cast("int")
            .alias("n_words"),
        )
        .filter("n_words > 0")
    )


def _sample_blocks(targets: DataFrame, layout: MixLayout) -> DataFrame:
    """Return the sampled `source`, `block` and `length` for each `shard` and `position`."""
    block_size = layout.block_words
    source_size = col("source_size")
    target_words = col("goal")
    blocks_per_epoch = _div(source_size + block_size - 1, block_size)
    full_blocks = _div(source_size, block_size)
    sources = targets.withColumn("goal", F.round("target").cast("long")).filter(
        "goal > 0"
    )
    quota = _div(target_words, source_size) * blocks_per_epoch + _div(
        target_words % source_size + block_size - 1, block_size
    )
    slots = _assign_slots(
        sources.select("source", source_size, target_words, quota.alias("quota")),
        layout,
    )

    epoch = _div(col("slot"), blocks_per_epoch)
    index = col("slot") % blocks_per_epoch
    slots = slots.withColumn("key", xxhash64(lit(layout.seed), "source", epoch))
    # Keep a source's trailing partial block last so that fractional epochs have exact word counts.
    block = when(
        index < full_blocks, permute_index(index, full_blocks, col("key"))
    ).otherwise(index)
    length = least(
        lit(block_size),
        least(source_size, target_words - epoch * source_size) - index * block_size,
    )
    return slots.select(
        "shard", "position", "source", block.alias("block"), length.alias("length")
    )


def _assign_slots(sources: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign a `shard` and `position` to each of a source's `quota` slots.

    Quotas are split evenly across shard groups, so each group can be sampled independently.
    """
    total_slots = sources.agg(F.sum("quota")).first()[0] or 1
    num_groups = -(-total_slots // (_SHARDS_PER_DRAW * layout.shard_blocks))
    quota, part = col("quota"), col("part")
    num_parts = least(quota, lit(num_groups))
    # Set the partition count explicitly: a few rows generate far more work than their size implies.
    num_partitions = min(num_groups, shuffle_partitions(sources.sparkSession))
    sources = sources.repartition(num_partitions, "source")
    slot_ranges = sources.withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    ).select(
        "source",
        "source_size",
        "goal",
        pmod(
            _div(part * num_groups, num_parts) + F.hash("source"), lit(num_groups)
        ).alias("group"),
        _div(part * quota, num_parts).alias("first"),
        _div((part + 1) * quota, num_parts).alias("stop"),
    )

    def sample_group(group_ranges: pa.Table) -> pa.Table:
        group_ranges = group_ranges.sort_by("source")
        group = group_ranges["group"][0].as_py()
        first_slots = group_ranges["first"].to_numpy()
        quotas = group_ranges["stop"].to_numpy() - first_slots
        rng = np.random.default_rng([layout.seed % 2**64, group])
        shards = _sample_shard_sources(quotas, layout.shard_blocks, rng)
        shard_sizes = np.array([len(shard) for shard in shards])
        source_indices = np.concatenate(shards)
        slots = np.empty_like(source_indices)
        slots[np.argsort(source_indices, kind="stable")] = concat_ranges(
            first_slots, quotas
        )
        slot_cols = {
            "slot": slots,
            "shard": np.repeat(
                group * _SHARDS_PER_DRAW + np.arange(len(shards)), shard_sizes
            ),
            "position": concat_ranges(np.zeros_like(shard_sizes), shard_sizes),
        }
        source_cols = {
            name: group_ranges[name].take(source_indices)
            for name in ("source", "source_size", "goal")
        }
        return pa.table(source_cols | slot_cols)

    schema = "source string, source_size long, goal long, slot long, shard long, position long"
    return (
        slot_ranges.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(sample_group, schema)
    )


def _sample_shard_sources(
    quotas: np.ndarray, shard_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Sample a source index for each position in each shard, meeting the quotas exactly.

    Per-shard counts are multinomial over the remaining quotas; draws over a quota are resampled.
    """
    remaining, shards = quotas.copy(), []
    for shards_left in range(
        min(_SHARDS_PER_DRAW, -(-remaining.sum() // shard_size)), 0, -1
    ):
        target_size = -(-remaining.sum() // shards_left)
        counts = np.zeros_like(remaining)
        while shortfall := target_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        shards.append(rng.permutation(np.repeat(np.arange(len(counts)), counts)))
    return shards
