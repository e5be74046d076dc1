"""Test that bulk near duplicates do not skew a language's quality threshold. All texts are synthetic."""

import math
import random

import pytest

from tests.builders import create_df
from tests.llm.corpus import (
    VOCABULARY,
    create_documents_df,
    collect_in_row_order,
    generate_text,
)
from tickloom.llm.quality import score_quality

SIZES = {"large": 400, "small": 30}


def generate_low_quality_text(seed, num_words):
    # Deliberately corrupt the generated prose.
    return " ".join(
        word.upper() + "!!" for word in generate_text(seed, num_words).split()
    )


def generate_near_duplicates(text, count):
    rng = random.Random(text)
    for _ in range(count):
        words = text.split()
        for i in rng.sample(range(len(words)), 2):
            words[i] = rng.choice(VOCABULARY)
        yield " ".join(words)


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return quality verdicts for languages with and without near duplicates.

    Each language under test has three low-quality texts, then prose shared by all languages of
    that size, then any near duplicates.
    """
    trusted_texts = [generate_text(seed, 200) for seed in range(100)]
    duplicate_sources = {
        "trusted": trusted_texts[1],
        "junk": generate_low_quality_text("flood", 200),
        "short junk": generate_low_quality_text("short", 40),
    }
    texts = [(text, "trusted") for text in trusted_texts]
    for size, count in SIZES.items():
        baseline_texts = [generate_low_quality_text(n, 200) for n in range(3)] + [
            generate_text((size, n), 200) for n in range(count)
        ]
        texts += [(text, size) for text in baseline_texts]
        for kind, original in duplicate_sources.items():
            texts += [
                (text, f"{size} {kind}")
                for text in [*baseline_texts, *generate_near_duplicates(original, 350)]
            ]
    docs_df = create_documents_df(
        spark, [(n, text, lang, "web", 0) for n, (text, lang) in enumerate(texts)]
    )
    trusted_ids_df = create_df(
        spark, [[doc_id] for doc_id in range(len(trusted_texts))], "doc_id long"
    )
    result = collect_in_row_order(score_quality(docs_df, trusted_ids_df))
    assert len(result) == len(texts) and all(row["perplexity"] for row in result)
    return result


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("flood", ["trusted", "junk", "short junk"])
def test_near_duplicate_group_counts_once_toward_threshold(verdicts, size, flood):
    baseline, with_duplicates = (
        [row for row in verdicts if row["lang"] == lang]
        for lang in (size, f"{size} {flood}")
    )
    expected = [False] * 3 + [True] * SIZES[size] + [flood == "trusted"] * 350
    assert [row["keep"] for row in with_duplicates] == expected
    assert (
        abs(
            math.log(
                with_duplicates[0]["max_perplexity"] / baseline[0]["max_perplexity"]
            )
        )
        < 0.05
    )
