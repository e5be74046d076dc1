"""Detect credentials in text using a single automaton for all rules.

The combined automaton scans each byte once, backwards from the end of the text, and marks where any
rule's match starts. Per-rule automata run only at those rare positions to find the match length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tickloom.llm.automaton import SEPARATOR_BYTE, Automaton, compile_patterns
from tickloom.llm.columns import mask_spans
from tickloom.llm.words import (
    code_points_before,
    group_into_lists,
    chunk_slices,
    to_struct_array,
    encode_with_terminator,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the prefix `lead` followed by a `value` of at least `min_bytes`."""

    kind: str
    value: str
    min_bytes: int = 1
    lead: str = ""


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules and the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, lead=r"Bearer\x20"),
    SecretRule("url_password", r"[^\s/:@]+@", 4, lead=r"://[^\s/:@]+:"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan the `text` column and add `secret_spans` (kind, start, end) and `masked_text`.

    Each rule yields its non-overlapping leftmost-longest matches. A match whose value is too short
    is dropped, and the search resumes after it. Spans from different rules may overlap; they are
    sorted by start and then by rule. Null and empty texts have no spans and are unchanged. Rows
    are scanned independently, so ids and duplicate rows do not affect the result.
    """
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    combined = compile_patterns(patterns, search_backwards=True)
    matchers = [
        _RuleMatcher(rule, compile_patterns([pattern, rule.lead]))
        for rule, pattern in zip(rules, patterns)
    ]

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        results = [
            _find_spans(texts[chunk], combined, matchers)
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_arrays(results)

    scanned = docs.withColumn("secret_spans", scan("text"))
    return scanned.withColumn(
        "masked_text", mask_spans(col("text"), col("secret_spans"))
    )


class _RuleMatcher:
    """Forward matcher for one rule, using an automaton for its full pattern and its prefix."""

    _WHOLE, _LEAD = 1, 2

    def __init__(self, rule: SecretRule, automaton: Automaton):
        transitions, accepts = automaton
        is_sink = (transitions == np.arange(len(accepts))[:, None]).all(axis=1)
        self.kind = rule.kind
        self._min_bytes = max(1, rule.min_bytes)
        self._transitions = transitions.tolist()
        self._accepts = accepts.tolist()
        self._dead = int(is_sink.argmax())

    def matches(self, data: bytes, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) byte offsets of each valid match, given all candidate starts."""
        next_idx = 0
        while next_idx < len(starts):
            start = pos = value_start = end = int(starts[next_idx])
            state = 0
            while (state := self._transitions[state][data[pos]]) != self._dead:
                pos += 1
                if self._accepts[state] & self._LEAD:
                    value_start = pos
                if self._accepts[state] & self._WHOLE:
                    end = pos
            if end - value_start >= self._min_bytes:
                yield start, end
            next_idx = starts.searchsorted(max(end, start + 1))


def _find_spans(
    texts: pa.Array, combined: Automaton, matchers: list[_RuleMatcher]
) -> pa.ListArray:
    joined, bounds = encode_with_terminator(texts, SEPARATOR_BYTE)
    data = np.frombuffer(joined, np.uint8)
    rule_masks = combined.accepts.take(combined.states(data[::-1]))[::-1]
    candidates = np.flatnonzero(rule_masks != 0)
    matches = sorted(
        (start, rule_idx, end)
        for rule_idx, matcher in enumerate(matchers)
        for start, end in matcher.matches(
            joined, candidates[(rule_masks[candidates] >> rule_idx & 1) == 1]
        )
    )
    start, rule_idx, end = np.array(matches, np.int64).reshape(-1, 3).T
    text_idx = np.searchsorted(bounds, start, "right") - 1
    offsets = code_points_before(data, np.stack((bounds[text_idx], start, end)))
    text_start, start, end = offsets.astype(np.int32)
    kinds = pa.array([matcher.kind for matcher in matchers], pa.string())
    spans = to_struct_array(
        kind=kinds.take(rule_idx), start=start - text_start, end=end - text_start
    )
    return group_into_lists(spans, text_idx, len(texts))
