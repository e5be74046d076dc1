"""Test PII detection against reference regexes and checksums. All addresses and numbers are fake."""

import random
import re

from tests.builders import collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_in_row_order
from tickloom.llm.personal_data import find_personal_data
from tickloom.llm.queries import personal_data_report


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mask_texts(spark, texts):
    result = collect_in_row_order(
        find_personal_data(create_documents_df(spark, corpus.make_document_rows(texts)))
    )
    return [row["masked_text"] for row in result]


def test_base_spans_match_reference_regardless_of_context(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        ".",
        "+",
        "+1",
        "-",
        "_",
        " ",
        "(",
        ")",
        "é",
        "😀",
        "\n",
    ]
    fragments += [
        "1",
        "1.2",
        "255",
        "256",
        "0" * 12,
        "4111 1111",
        "4111111111111111",
        " version ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2_000)]
    result = collect_in_row_order(
        find_personal_data(create_documents_df(spark, corpus.make_document_rows(texts)))
    )
    for row in result:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["personal_spans"]]
        assert sorted(s for s in spans if s[0] in REFERENCE_PII_RULES) == sorted(
            find_reference_spans(row["text"])
        )
    assert {span["kind"] for row in result for span in row["personal_spans"]} >= set(
        REFERENCE_PII_RULES
    )


def test_matches_are_validated_by_checksum_and_context(spark):
    masked = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "DE89370400440532013000": "[IBAN]",
        "4111-1111-1111-1111.": "[CARD].",
        "Amex 378282246310005": "Amex [SHORT_CARD]",
        "call (202) 555-0143 or 202.555.0144": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "202-555-0143 (mobile)": "[LOCAL_PHONE] (mobile)",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "😀 10.0.0.1@mail.example.com!": "😀 [IP]!",
    }
    unchanged = [
        "GB83 WEST 1234 5698 7654 32",
        "4111-1111-1111-1112",
        "378282246310005",
        "call about order 202-555-0143",
        "123-45-6789",
        "SSN 666-45-6789",
        "999.1.2.3.4",
    ]
    assert mask_texts(spark, [*masked, *unchanged]) == [*masked.values(), *unchanged]


def test_context_extends_past_adjacent_matches_up_to_window_limit(spark):
    expected = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "😀 123-45-6789, 234-56-7890 (SSN)": "😀 [SSN], [SSN] (SSN)",
        "Amex 378282246310005, 371449635398431": "Amex [SHORT_CARD], [SHORT_CARD]",
        f"SSN 123-45-6789{'😀' * 25}234-56-7890": f"SSN [SSN]{'😀' * 25}[SSN]",
        f"SSN 123-45-6789{'😀' * 26}234-56-7890": f"SSN [SSN]{'😀' * 26}234-56-7890",
    }
    assert mask_texts(spark, expected) == list(expected.values())


def test_large_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    long_runs = [
        "7" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "a" * 500_000 + "@",
    ]
    email_texts = ["é me@example.com " * 30_000, "a@" + "b." * 100_000 + "c"]
    assert mask_texts(spark, long_runs + email_texts) == [
        *long_runs,
        "é [EMAIL] " * 30_000,
        "[EMAIL]",
    ]


def test_preserves_edge_case_rows_and_uses_no_python_workers(spark):
    result_df = find_personal_data(create_documents_df(spark, corpus.EDGE_CASE_ROWS))
    assert [row["masked_text"] for row in collect_in_row_order(result_df)] == [
        row[1] for row in corpus.EDGE_CASE_ROWS
    ]
    assert not corpus.uses_python_workers(result_df)
    assert mask_texts(spark, []) == []


def test_report_matches_reference_on_sample_corpus(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in corpus.read_sample_table("documents")
    }
    report = collect_dicts(personal_data_report(spark, corpus.get_sample_corpus_dir()))
    assert len(report) == len(texts) and any(row["spans"] for row in report)
    for row in report:
        spans = find_reference_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == corpus.sha256(
            ",".join("%s:%d:%d" % span for span in spans)
        )
        for kind in REFERENCE_PII_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
