"""Source mixing tests: check targets against an iterative reference and the output word by word."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import collect_dicts, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, split_words
from tickloom.llm import mixing
from tickloom.llm.queries import source_mix
from tickloom.session import setting

LAYOUT = mixing.MixLayout(block_words=16, shard_blocks=8)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget, remaining_weight = 1.5 * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert sampled_counts[row["source"]] == pytest.approx(row["target"], abs=0.5)
        epochs = row["target"] // max(1, row["source_size"])
        assert epochs * row["size"] <= row["taken"] <= min(2, epochs + 1) * row["size"]


def compute_sizes_and_targets(docs):
    sizes = mixing.document_sizes(docs)
    return sizes, mixing.source_targets(sizes, mixing.cyclic_weights((5, 2, 1)))


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in which every word is unique across the corpus."""
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "\uffff", None]
    texts = [
        " \n".join(f"{doc_id}-{i}" for i in range(rng.randint(0, 70)))
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, text, "en", rng.choice(sources), 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_documents_df(spark, [*rows, (200, "200-0", "en", "tiny", 0)])


def test_blocks_match_sampled_word_counts(docs):
    sizes, targets = compute_sizes_and_targets(docs)
    sampled_rows = collect_dicts(
        mixing.with_sampled_word_counts(sizes, targets, LAYOUT)
    )
    assert_meets_targets(sampled_rows)

    pieces = mixing.with_piece_texts(mixing.plan_mix(sizes, targets, LAYOUT), docs)
    blocks = collect_dicts(mixing.assemble_blocks(pieces))
    word_counts = Counter(
        word for block in blocks for word in split_words(block["text"])
    )
    words_per_doc = Counter(int(word.split("-")[0]) for word in word_counts.elements())
    assert words_per_doc == {
        row["doc_id"]: row["taken"] for row in sampled_rows if row["taken"]
    }
    assert max(word_counts.values()) == 2

    partial_blocks_per_source = Counter(
        block["source"] for block in blocks if len(split_words(block["text"])) != 16
    )
    blocks_per_shard = Counter(block["shard"] for block in blocks)
    assert (
        max(partial_blocks_per_source.values()) <= 2
        and set(blocks_per_shard.values()) <= {7, 8, 9}
        and len(blocks_per_shard) > 64
    )
    assert len({(block["shard"], block["position"]) for block in blocks}) == len(blocks)


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_plan(df, layout):
        pieces = mixing.plan_mix(*compute_sizes_and_targets(df), layout)
        return collect_sorted_rows(
            pieces, "shard", "position", "place", "doc_id", "first_word", "n_words"
        )

    expected = collect_plan(docs, LAYOUT)
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert collect_plan(docs.repartition(5), LAYOUT) == expected
    assert collect_plan(docs, mixing.MixLayout(16, 8, seed=1)) != expected


def test_permute_index_is_bijective_and_randomizes_order(spark):
    for size in (1, 2, 97, 1_000):
        permuted_col = mixing.permute_index(col("id"), lit(size), lit(7)).alias("to")
        permuted_indices = [
            row["to"] for row in collect_dicts(spark.range(size).select(permuted_col))
        ]
        assert sorted(permuted_indices) == list(range(size))
    assert 400 < sum(permuted_indices[:100]) / 100 < 600


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = create_documents_df(spark, corpus.EDGE_CASE_ROWS)
    sampled_rows = collect_dicts(
        mixing.with_sampled_word_counts(*compute_sizes_and_targets(docs))
    )
    assert sorted(row["size"] for row in sampled_rows) == sorted(
        len(split_words(r[1])) for r in corpus.EDGE_CASE_ROWS
    )
    assert_meets_targets(sampled_rows)
    pieces = collect_dicts(
        mixing.with_piece_texts(mixing.plan_mix(*compute_sizes_and_targets(docs)), docs)
    )
    assert sum(len(split_words(p["text"])) for p in pieces) == sum(
        row["taken"] for row in sampled_rows
    )
    assert (
        collect_dicts(
            mixing.with_sampled_word_counts(
                *compute_sizes_and_targets(create_documents_df(spark, []))
            )
        )
        == []
    )


def test_duplicate_rows_produce_separate_pieces(spark):
    rows = [
        (7, "a b c d", "en", source, 7)
        for source in ("books", "web")
        for _ in range(500)
    ]
    docs = create_documents_df(spark, rows)
    pieces = collect_dicts(
        mixing.with_piece_texts(
            mixing.plan_mix(*compute_sizes_and_targets(docs), LAYOUT), docs
        )
    )
    assert Counter((piece["source"], piece["text"]) for piece in pieces) == {
        ("books", "a b c d"): 1_000,
        ("web", "a b c d"): 500,
    }


def test_source_with_null_weight_has_zero_target(docs):
    targets = mixing.source_targets(
        mixing.document_sizes(docs), when(col("source") == "a", 1)
    )
    for row in collect_dicts(targets):
        assert row["target"] == (2 * row["source_size"] if row["source"] == "a" else 0)


def test_source_mix_report_on_sample_corpus(spark):
    report = collect_dicts(source_mix(spark, corpus.get_sample_corpus_dir()))
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in corpus.read_sample_table("documents")
    }
    assert {row["doc_id"]: row["size"] for row in report} == sizes
    assert_meets_targets(report)
