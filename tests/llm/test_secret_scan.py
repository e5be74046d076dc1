"""Test the DFA and secret scanner against a backtracking regex engine. All credentials are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_in_row_order
from tickloom.llm.automaton import compile_patterns
from tickloom.llm.queries import secret_report
from tickloom.llm.secret_scan import BASE_RULES, find_secrets

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
PATTERNS = ["ab*c", "(a|bc)+a", "a{2,3}b?", "(?i:C)[^a]*a", "(a*b*)*c", "(a+|b)c|."]
REVERSE_AUTOMATON = compile_patterns(PATTERNS, search_backwards=True)


def find_reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(deadline=None)
@given(st.text("abc\n", min_size=1, max_size=14))
def test_single_reverse_scan_finds_all_match_starts(text):
    data = np.frombuffer(text.encode(), np.uint8)
    accept_masks = REVERSE_AUTOMATON.accepts[REVERSE_AUTOMATON.states(data[::-1])][::-1]
    for bit, pattern in enumerate(PATTERNS):
        expected = [bool(re.match(pattern, text[i:])) for i in range(len(text))]
        assert (accept_masks >> bit & 1).tolist() == expected


def test_dfa_state_propagates_across_lanes():
    automaton = compile_patterns(["(aaa)*"])
    accepted = automaton.accepts[automaton.states(np.full(2_000, ord("a"), np.uint8))]
    assert np.flatnonzero(accepted).tolist() == list(range(2, 2_000, 3))


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = {
        len(compile_patterns([pattern]).accepts)
        for pattern in ("(a|b)*abb", "(a*b*)*a(bb|b{2})")
    }
    assert state_counts == {5}


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="cannot express"):
        compile_patterns([pattern])


def test_base_spans_match_backtracking_engine(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "toKen",
        "to\u212aen",
        "=",
        "=",
        ":",
        " ",
        "'",
        '"',
    ]
    fragments += ["abc", "0123456789ab", "AKIA", "ABCDEFGH", "é", "😀", "\n", "x"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "token=token: abcdefg",
        "secret" + " " * 5_000 + "=abcdef",
        "f" * 100_000,
        "a" * 12,
        "a" * 12,
    ]
    docs_df = create_documents_df(
        spark, corpus.make_document_rows(texts) + corpus.EDGE_CASE_ROWS
    )
    result = collect_in_row_order(find_secrets(docs_df, BASE_RULES))
    assert len(result) == docs_df.count()
    for row in result:
        assert [
            tuple(span.values()) for span in row["secret_spans"]
        ] == find_reference_spans(row["text"])
    assert {span["kind"] for row in result for span in row["secret_spans"]} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_and_masks_additional_secret_formats(spark):
    masked = {
        "use ghp_" + "Z" * 36 + ".": "use [CODE_HOST_TOKEN].",
        "xoxb-" + "0-" * 10 + " and xoxb-1": "[CHAT_TOKEN] and xoxb-1",
        "Bearer " + "Z" * 20 + ", Bearer of news": "[BEARER], Bearer of news",
        "db://me:madeup@host/": "db[URL_PASSWORD]host/",
        "eyJ" + "Z" * 12 + ".eyJ" + "Z" * 12 + ".ZZ!": "[WEB_TOKEN]!",
        "-----BEGIN TEST PRIVATE KEY-----\nZZZZ\n-----END": "[PRIVATE_KEY]-----END",
        "é token=" + "a" * 30 + " é": "é [ASSIGN] é",
        None: None,
    }
    result = collect_in_row_order(
        find_secrets(create_documents_df(spark, corpus.make_document_rows(masked)))
    )
    assert [row["masked_text"] for row in result] == list(masked.values())


def test_handles_empty_input(spark):
    assert (
        find_secrets(create_documents_df(spark, []), BASE_RULES).toArrow().num_rows == 0
    )


def test_report_matches_reference_on_sample_corpus(spark):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpus.read_sample_table("documents", "sf0.01")
    }
    report = collect_dicts(secret_report(spark, corpus.get_sample_corpus_dir("sf0.01")))
    assert len(report) == len(texts) and any(row["spans"] for row in report)
    for row in report:
        spans = find_reference_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == corpus.sha256(
            ",".join("%s:%d:%d" % span for span in spans)
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
