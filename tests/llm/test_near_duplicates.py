"""Test near-duplicate detection against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    collect_in_row_order,
    generate_text,
    split_words,
)
from tickloom.llm import near_duplicates as search
from tickloom.llm.components import find_connected_components
from tickloom.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tickloom.llm.probminhash import (
    compute_signatures,
    similarity,
    similarity_upper_bound,
)
from tickloom.llm.queries import near_duplicates
from tickloom.llm.shingles import shingle_bags
from tickloom.llm.tables import workspace


def count_shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def compute_equivalence_classes(texts):
    bags = [count_shingles(text) for text in texts]
    classes = [{i} for i in range(len(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if b not in classes[a] and not bags[a].keys().isdisjoint(bags[b].keys()):
            if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9:
                merged = classes[a] | classes[b]
                for member in merged:
                    classes[member] = merged
    return classes


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    rng = random.Random(1)
    book_words = generate_text("book", 400).split()
    numbers = list(map(str, range(49)))
    variants = [
        apply_random_edits(generate_text("family", 150), rng, rng.randint(1, 4))
        for _ in range(90)
    ]
    overlapping = [" ".join(book_words[i : i + 120]) for i in range(0, 200, 10)]
    with_boilerplate = [
        f"{generate_text('frame', 100)} {generate_text(n // 2, 25)} {n}"
        for n in range(40)
    ]
    near_threshold = [" ".join(numbers), " ".join(numbers[:40]), " ".join(numbers[10:])]
    weighted = [
        "spam " * 100 + "a b c d e",
        "spam " * 90 + "v w x y z",
        "spam " * 5 + "a b c d e",
    ]
    duplicates = [generate_text("copy", 50)] * 300 + [
        generate_text("copy", 50).replace(" ", "\n").replace("k", "K")
    ]
    texts = (
        variants
        + overlapping
        + with_boilerplate
        + near_threshold
        + weighted
        + duplicates
        + ["a b", "A  b", "b a"]
    )
    rng.shuffle(texts)
    return corpus.make_document_rows(texts) + corpus.EDGE_CASE_ROWS


WORD_BAG_STRATEGY = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=25).map(
    " ".join
)


@settings(deadline=None)
@given(WORD_BAG_STRATEGY, WORD_BAG_STRATEGY)
def test_similarity_matches_reference_and_respects_upper_bound(text_a, text_b):
    x = count_shingles(text_a, 1)
    y = count_shingles(text_b, 1)
    exact = similarity(shingle_bags(pa.array([text_a, text_b]), 1), 0, 1)
    assert exact == pytest.approx(probability_jaccard(x, y))
    overlap_ratios = (
        np.array([sum(bag[shingle] for shingle in x & y) / bag.total()])
        for bag in (x, y)
    )
    assert exact <= similarity_upper_bound(*overlap_ratios)[0] + 1e-12


def test_signature_collision_rate_approximates_similarity():
    texts = [
        "a a a a a a b",
        "a b b c",
        "a",
        generate_text(1, 30_000),
        generate_text(2, 200),
    ]
    bags = shingle_bags(pa.array(texts), 1)
    signatures = compute_signatures(bags, 8_192)
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            similarity(bags, a, b), abs=0.02
        )
    assert (
        compute_signatures(shingle_bags(pa.array(texts[1:2]), 1), 8_192)
        == signatures[1]
    ).all()


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(100)] + [(-1, -n) for n in range(2, 500)]
    with workspace(spark, "test") as store:
        labels = collect_dicts(
            find_connected_components(create_df(spark, edges, "a long, b long"), store)
        )
    assert len(labels) == 600
    assert len({row["component"] for row in labels}) == 2
    assert all((row["node"] < 0) == (row["component"] < 0) for row in labels)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(rows=2, bands=16, block_bytes=20_000)]
)
def test_classes_match_all_pairs_reference(spark, matching):
    rows = make_near_duplicate_rows()
    result = collect_in_row_order(
        near_duplicate_classes(create_documents_df(spark, rows), matching)
    )
    for row, members in zip(
        result, compute_equivalence_classes([row[1] for row in rows]), strict=True
    ):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        assert (row["class_id"], row["class_size"]) == (
            min(ids, default=None),
            len(members),
        )


def test_shared_boilerplate_does_not_trigger_blockwise_comparison(spark, monkeypatch):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}-{i}" for i in range(num_words))

    paired_texts = [
        f"{make_numbered_text('notice', 140)} {make_numbered_text(n // 2, 60)} {n}"
        for n in range(200)
    ]
    form_texts = [
        f"{make_numbered_text('form', 170)} {make_numbered_text(f'entry{n}', 30)}"
        for n in range(200)
    ]
    original_tiles, counts = search._tiles, []

    def tiles_spy(members, *args):
        tiles_df = original_tiles(members, *args)
        counts.extend((members.select("node").distinct().count(), tiles_df.count()))
        return tiles_df

    monkeypatch.setattr(search, "_tiles", tiles_spy)
    result = collect_in_row_order(
        near_duplicate_classes(
            create_documents_df(
                spark, corpus.make_document_rows(paired_texts + form_texts)
            )
        )
    )
    assert [row["class_id"] for row in result] == [
        n - n % 2 if n < 200 else n for n in range(400)
    ]
    candidate_count, tile_row_count = counts
    assert 0 < candidate_count <= len(form_texts) and tile_row_count == 0


def test_tiles_cover_all_candidate_pairs(spark):
    rng = random.Random(4)
    members = [
        (bucket, node, rng.randrange(num_components), 1_000, rng.choice(overlap_ratios))
        for bucket, num_components, overlap_ratios in [
            (0, 50, (0.82, 0.85, 0.88, 0.95)),
            (1, 2, (0.85, 1, 1)),
        ]
        for node in range(60)
    ]
    members_df = create_df(
        spark,
        members,
        "bucket long, node long, component long, bytes int, share double",
    )
    with workspace(spark, "test") as store:
        tiles = collect_dicts(
            search._tiles(members_df, MatchConfig(block_bytes=5_000), store)
        )
    covered_pairs = {
        (a["bucket"], frozenset((a["node"], b["node"])))
        for a, b in itertools.product(tiles, tiles)
        if (a["bucket"], a["low"], a["high"]) == (b["bucket"], b["low"], b["high"])
        and (a["block"], b["block"]) == (a["low"], a["high"])
    }
    for a, b in itertools.combinations(members, 2):
        if a[0] == b[0] and a[2] != b[2] and 1 / (1 / a[4] + 1 / b[4] - 1) >= 0.8:
            assert (a[0], frozenset((a[1], b[1]))) in covered_pairs
    assert sum(bucket == 0 for bucket, _ in covered_pairs) < 0.7 * 60 * 61 / 2


def test_deduplication_keeps_one_row_per_class(spark):
    deduplicated = collect_in_row_order(
        drop_near_duplicates(create_documents_df(spark, corpus.EDGE_CASE_ROWS))
    )
    expected = [
        row for i, row in enumerate(corpus.EDGE_CASE_ROWS) if i not in (1, 2, 7)
    ]
    assert [tuple(row.values())[:5] for row in deduplicated] == expected


def test_handles_empty_input(spark):
    assert collect_dicts(near_duplicate_classes(create_documents_df(spark, []))) == []


def test_report_matches_reference_on_sample_corpus(spark):
    docs = corpus.read_sample_table("documents")
    classes = compute_equivalence_classes([doc["text"] for doc in docs])
    expected = {
        d["doc_id"]: min(docs[m]["doc_id"] for m in c) for d, c in zip(docs, classes)
    }
    report = collect_dicts(near_duplicates(spark, corpus.get_sample_corpus_dir()))
    assert {row["doc_id"]: row["class_id"] for row in report} == expected
    assert {row["doc_id"] for row in report if row["keep"]} == set(expected.values())
