"""Test the Kneser-Ney model against a recursive reference, and the quality filter on corrupted text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_in_row_order, generate_text
from tickloom.folders import Folder
from tickloom.llm import kneser_ney, tables
from tickloom.llm.ngrams import (
    WEIGHT_UNIT,
    ngram_columns,
    ngram_key,
    suffix_keys,
    encode_tokens,
)
from tickloom.llm.parcels import pack, unpack
from tickloom.llm.perplexity import log_perplexities, shard_model
from tickloom.llm.quality import score_quality
from tickloom.llm.queries import quality_verdicts
from tickloom.llm.words import WHITESPACE_TABLE, TokenizedTexts


def extract_ngrams(text, order):
    token_ids = encode_tokens(
        TokenizedTexts(pa.array([text], pa.string()), WHITESPACE_TABLE)
    ).tolist()
    padded = ["<s>"] * (order - 1) + token_ids + ["</s>"]
    return [tuple(padded[i : i + order]) for i in range(len(token_ids) + 1)]


def compute_oov_log_probs(text, spelling_model):
    tokens = TokenizedTexts(pa.array([text], pa.string()), WHITESPACE_TABLE)
    return (
        np.append(
            spelling_model.weights(tokens, encode_tokens(tokens)), spelling_model.mark
        )
        * WEIGHT_UNIT
    )


def train_reference_model(texts, order):
    counts, stats_by_order = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text, order)),
        {},
    )
    for length in range(order, 0, -1):
        counts_of_counts = Counter(counts.values())
        discounts = [
            0,
            *kneser_ney.estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]),
        ]
        discounts[1] = 1 if length == order else discounts[1]
        totals, backoff_mass = defaultdict(int), defaultdict(float)
        for ngram, count in counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
        stats_by_order[length] = counts, discounts, totals, backoff_mass
        counts = Counter(ngram[1:] for ngram in counts)

    def log_probability(ngram, oov_log_prob):
        if not ngram:
            return oov_log_prob
        counts, discounts, totals, backoff_mass = stats_by_order[len(ngram)]
        lower_order_log_prob = log_probability(ngram[1:], oov_log_prob)
        total = totals[ngram[:-1]]
        if not total:
            return lower_order_log_prob
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        backoff_log_prob = (
            math.log(backoff_mass[ngram[:-1]] / total) + lower_order_log_prob
        )
        return (
            math.log(discounted_count / total + math.exp(backoff_log_prob))
            if discounted_count
            else backoff_log_prob
        )

    return log_probability


def create_doc_ids_df(spark, doc_ids):
    return create_df(spark, [[doc_id] for doc_id in doc_ids], "doc_id long")


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**62), st.integers(-(2**40), 2**40)), min_size=1)
)
def test_pack_unpack_round_trip(entries):
    keys, values = np.array(sorted(entries * 2)).T
    for field_bits in (3, 16, 63):
        assert np.array_equal(
            unpack(pack(keys, values, field_bits), field_bits), (keys, values)
        )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert kneser_ney.estimate_discounts([0, 0, 0, 0]) == [0.5, 1, 1.5]


@pytest.mark.parametrize("order, passes", [(2, 1), (3, 3), (4, 1)])
def test_sharded_scores_match_reference_model(spark, order, passes):
    rng = random.Random(2)
    phrases = [generate_text(seed, 4) for seed in range(150)]
    texts = [" ".join(rng.choices(phrases, k=20)) + f" Rare{n}!" for n in range(90)]
    rows = corpus.make_document_rows(texts + ["ka lo"] * 500) + corpus.EDGE_CASE_ROWS
    docs_df = create_documents_df(spark, rows)
    model = kneser_ney.train(docs_df.filter("row < 60"), order, passes)
    log_probability = train_reference_model(texts[:60], order)
    for held_entries in (0, 300, 2**20):
        scores_df = log_perplexities(
            docs_df, model, "row", passes=passes, held_entries=held_entries
        )
        for row, score in zip(
            rows, scores_df.toArrow().sort_by("row").to_pylist(), strict=True
        ):
            oov_log_probs = compute_oov_log_probs(row[1], model.spelling)
            log_probs = list(
                map(log_probability, extract_ngrams(row[1], order), oov_log_probs)
            )
            assert score["n_words"] == len(log_probs) - 1
            assert score["log_perplexity"] == pytest.approx(
                -sum(log_probs) / len(log_probs), abs=4e-3
            )


def test_ngram_keys_match_between_training_and_scoring(spark):
    ngrams = np.random.default_rng(1).integers(-(2**63), 2**63, (3, 50))
    ngrams_df = create_df(spark, ngrams.T.tolist(), "a long, b long, c long")
    keys = ngrams_df.select(
        *(ngram_key(columns) for columns in ("a", "ab", "abc"))
    ).collect()
    assert np.array_equal(np.array(keys).T, suffix_keys(ngrams))


def test_training_stores_highest_order_ngrams_one_pass_at_a_time(spark, monkeypatch):
    original_stored = tables.stored
    row_counts = {}
    on_disk_counts = []

    def stored_spy(df, path):
        df = original_stored(df, path)
        if set(ngram_columns(3)) <= set(df.columns):
            row_counts[path] = df.count()
            on_disk_counts.append(
                sum(
                    n
                    for table_path, n in row_counts.items()
                    if Folder(spark, table_path).exists()
                )
            )
        return df

    # Use synthetic words so that each of the 3,000 trigrams occurs exactly once.
    text = " ".join(f"w{i}" for i in range(2_999))
    monkeypatch.setattr(tables, "stored", stored_spy)
    kneser_ney.train(
        create_documents_df(spark, corpus.make_document_rows([text])), order=3, passes=2
    )
    assert sum(row_counts.values()) == 3_000 and max(on_disk_counts) < 0.6 * 3_000


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Track bytes sent to Python per column, for `all` batches and `large` ones (over 5 MiB)."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    accumulators = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def map_in_arrow_spy(df, func, schema):
        column_accumulators = {
            name: (accumulators[name, "all"], accumulators[name, "large"])
            for name in df.columns
        }

        def record_batch_bytes(batch):
            for name, (total_bytes, large_batch_bytes) in column_accumulators.items():
                total_bytes.add(batch[name].nbytes)
                large_batch_bytes.add(
                    batch[name].nbytes if batch.nbytes > 5 * 2**20 else 0
                )
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_bytes, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return lambda column, category: accumulators[column, category].value


def test_large_partition_is_fully_processed_in_small_arrow_batches(spark, batch_bytes):
    # Synthetic texts with long words, 10 MB in total.
    texts = [
        " ".join(w * 50 for w in generate_text(seed, 250).split())
        for seed in range(200)
    ]
    docs_df = create_documents_df(spark, corpus.make_document_rows(texts)).coalesce(1)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    result = collect_in_row_order(
        score_quality(docs_df, create_doc_ids_df(spark, range(200)))
    )
    assert [row["n_words"] for row in result] == [250] * 200
    assert batch_bytes("text", "all") > sum(map(len, texts)) > 8 * 2**20
    assert batch_bytes("text", "large") == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_model_is_packed_once_across_passes(spark, batch_bytes):
    docs_df = create_documents_df(
        spark, corpus.make_document_rows(generate_text(seed, 100) for seed in range(20))
    )
    model = kneser_ney.train(docs_df)
    assert log_perplexities(docs_df, model, passes=3, held_entries=0).count() == 20
    assert batch_bytes("weight", "all") == pytest.approx(
        8 * model.weights.count(), rel=0.05
    )


def test_merged_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, absent_keys = np.random.default_rng(3).integers(0, 2**63, (2, 300_000))
    ones = np.ones_like(keys)
    weights_df = spark.createDataFrame(
        pa.table({"key": keys, "weight": ones, "uses": ones})
    )
    lookup = shard_model(
        kneser_ney.LanguageModel(3, weights_df.repartition(5), None, 0), 0
    ).lookup
    assert lookup.answer(keys)[1].all() and lookup.answer(absent_keys)[1].mean() < 0.02


def compute_log_perplexities(spark, trusted_texts, texts):
    model = kneser_ney.train(
        create_documents_df(spark, corpus.make_document_rows(trusted_texts))
    )
    scores_df = log_perplexities(
        create_documents_df(spark, corpus.make_document_rows(texts)), model, "row"
    )
    return scores_df.toArrow().sort_by("row")["log_perplexity"].to_pylist()


def test_large_vocabulary_has_no_token_collisions(spark):
    # Synthetic words with the same shape: 70,000 equally frequent and one out-of-vocabulary (OOV).
    *words, oov_word = [f"w{i:05}" for i in range(70_001)]
    *known_scores, oov_score = compute_log_perplexities(
        spark, words * 2, [*words, oov_word]
    )
    assert (
        max(known_scores) - min(known_scores) < 0.05
        and oov_score > max(known_scores) + 1
    )


def test_spelling_model_penalizes_oov_words(spark):
    rng = random.Random(4)

    def generate_gibberish(num_words, word_length):
        # Synthetic words of random letters, all with the same shape.
        return " ".join(
            "".join(rng.choices("bcfhjqwxy", k=word_length)) for _ in range(num_words)
        )

    trusted_texts = [
        f"{generate_text(seed, 80)} {generate_gibberish(20, 8)}" for seed in range(60)
    ]
    texts = [
        generate_text("new", 100),
        generate_gibberish(100, 7),
        generate_gibberish(100, 11),
    ]
    prose_score, short_oov_score, long_oov_score = compute_log_perplexities(
        spark, trusted_texts, texts
    )
    assert (
        short_oov_score > prose_score + 5
        and long_oov_score > short_oov_score + 4 * math.log(9)
    )


def test_per_language_threshold_rejects_low_quality_text_and_keeps_unseen_prose(spark):
    rng = random.Random(8)
    english_texts = [
        generate_text(seed, rng.choice([8, 150, 400])) for seed in range(300)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("ABCDEFGHIJKL", k=200)) for _ in range(60)
    ]
    words = generate_text("junk", 200).split()
    low_quality_texts = [
        " ".join(w.upper() + "!!" for w in words),
        " | ".join(words),
        "ka " * 200,
    ]
    rows = corpus.make_document_rows(
        english_texts + low_quality_texts + english_texts[1:2] * 200
    )
    rows += [
        (1_000 + n, text, None, "web", 0)
        for n, text in enumerate([generate_text(0, 300), *small_vocab_texts])
    ]
    trusted_ids_df = create_doc_ids_df(
        spark, [*range(150), *range(150), *range(1_001, 1_030), None]
    )
    result = collect_in_row_order(
        score_quality(
            create_documents_df(spark, rows + corpus.EDGE_CASE_ROWS), trusted_ids_df
        )
    )
    assert [r["doc_id"] for r in result[: len(rows)] if not r["keep"]] == [
        300,
        301,
        302,
        1_000,
    ]
    edge_case_results = result[len(rows) :]
    assert [row["keep"] for row in edge_case_results[:3]] == [False] * 3
    assert all(edge_case_results[i]["keep"] for i in (4, 6, 7, 8, 9, 10))


def test_keeps_all_nonempty_documents_when_trusted_set_is_empty(spark):
    docs_df = create_documents_df(
        spark, corpus.make_document_rows([generate_text(1, 50), "| | |", None])
    )
    result = collect_in_row_order(score_quality(docs_df, create_doc_ids_df(spark, [])))
    assert [row["keep"] for row in result] == [True, True, False]
    assert (
        collect_dicts(
            score_quality(create_documents_df(spark, []), create_doc_ids_df(spark, [1]))
        )
        == []
    )


def test_verdicts_agree_with_labels_on_sample_corpus(spark):
    keep_by_doc_id = {
        row["doc_id"]: row["keep"]
        for row in collect_dicts(
            quality_verdicts(spark, corpus.get_sample_corpus_dir())
        )
    }
    confusion_matrix = Counter(
        (label["quality"], keep_by_doc_id[label["doc_id"]])
        for label in corpus.read_sample_table("labels")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
