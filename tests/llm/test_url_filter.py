"""Test URL rules on handwritten cases and model scores against a reference. All URLs are fake."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tickloom.llm.queries import URL_RULES, url_verdicts
from tickloom.llm.url_filter import UrlRule, apply_rules, is_held_out, classify_urls

RULES = [UrlRule("block", "bad.test", "/"), UrlRule("allow", "good.test", "/")]
SHADY = ["casino", "pills", "xxx", "bonus777"]
SOBER = ["library", "science", "recipes", "history"]


def create_pages_df(spark, urls):
    pages_df = create_df(spark, enumerate(urls), "row int, url string")
    return pages_df.withColumns(
        {name: lit("mine") for name in corpus.CONFLICTING_COLUMNS}
    )


def generate_url(rng, words, domain):
    subdomain, path = ("-".join(rng.choices(words, k=2)) for _ in range(2))
    return f"https://{subdomain}.{domain}/{path}/{rng.randint(0, 999)}"


def extract_context_char_pairs(url):
    padded = b"\xfe" + url.encode() + b"\xff"
    return [(padded[max(0, i - 4) : i], padded[i]) for i in range(1, len(padded))]


def train_witten_bell(urls):
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for url in urls for pair in extract_context_char_pairs(url)
    ):
        for start in range(len(context) + 1):
            counts_by_context[context[start:]][byte] += 1

    def probability(context, byte):
        prob = 1 / 256
        for start in reversed(range(len(context) + 1)):
            if (counts := counts_by_context[context[start:]]).total() >= 3:
                prob = (counts[byte] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return prob

    return lambda url: sum(
        math.log(probability(*pair)) for pair in extract_context_char_pairs(url)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "x://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result = corpus.collect_in_row_order(
        apply_rules(create_pages_df(spark, expected), URL_RULES)
    )
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in result] == list(
        expected.values()
    )


def test_models_match_reference_scores_and_classify_unmatched_urls(spark):
    rng = random.Random(9)
    url_specs = [
        (SHADY, "bad.test"),
        (SOBER, "good.test"),
        (SHADY, "x.example"),
        (SOBER, "x.example"),
    ]
    urls = [generate_url(rng, *spec) for spec in url_specs for _ in range(150)]
    classified_df = classify_urls(create_pages_df(spark, urls + urls[:1] * 200), RULES)
    result = corpus.collect_in_row_order(
        classified_df.withColumn("held_out", is_held_out(col("url")))
    )
    assert [row["verdict"] for row in result[:600]] == (
        ["block"] * 150 + ["allow"] * 150
    ) * 2

    training_rows = [row for row in result if row["rule"] and not row["held_out"]]
    block_log_prob, allow_log_prob = (
        train_witten_bell(
            {row["url"] for row in training_rows if row["verdict"] == verdict}
        )
        for verdict in ("block", "allow")
    )
    for row in result:
        expected = (block_log_prob(row["url"]) - allow_log_prob(row["url"])) / (
            len(row["url"]) + 1
        )
        assert row["log_ratio"] == pytest.approx(expected, abs=1e-4)
    held_out_rows = [row for row in result[:300] if row["held_out"]]
    residual_sum = sum(
        row["block_probability"] - (row["verdict"] == "block") for row in held_out_rows
    )
    assert abs(residual_sum / len(held_out_rows)) < 0.02


def test_allows_edge_case_urls_when_one_class_has_no_training_examples(spark):
    urls = [None, None, "", "😀", "http://a/" + "x" * 100_000, "http://bad.test/"]
    result = corpus.collect_in_row_order(
        classify_urls(create_pages_df(spark, urls), RULES)
    )
    assert [row["verdict"] for row in result] == ["allow"] * 5 + ["block"]
    assert {row["block_probability"] for row in result} == {None}


def test_handles_empty_pages_and_rules(spark):
    assert collect_dicts(classify_urls(create_pages_df(spark, []), [])) == []


def test_classifies_every_page_in_sample_corpus(spark):
    report = collect_dicts(url_verdicts(spark, corpus.get_sample_corpus_dir()))
    assert sorted(r["page_id"] for r in report) == sorted(
        p["page_id"] for p in corpus.read_sample_table("pages")
    )
    assert {row["verdict"] for row in report} == {"allow", "block"}
