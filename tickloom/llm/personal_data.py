"""Finding and masking personal data, with built-in functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
nearby raise or lower their score. It is one projection, without a shuffle.

The patterns use possessive repeats and look-behinds. These do not change what matches, but keep a
megabyte of letters or digits from costing quadratic time or overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from tickloom.llm.columns import (
    extract_span_texts,
    let,
    mask_spans,
    empty_if_null,
    running_sum,
)

_SCORED_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,score:double>>"
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CUE_BONUS, _DOUBT_PENALTY = 0.35, 0.2
# Words that suggest a harmless number.
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def weighted(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(place % 2 == 1, doubled).otherwise(digit)) - ord("0")

    values = transform(split(reverse(digits), ""), weighted)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number, in capitals and unspaced, checks out."""

    def extend(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return aggregate(split(rotated, ""), lit(0), extend) == 1


def _digit_count_validator(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(least, most)


def _card_validator(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(least, most)(match) & passes_luhn(
        _extract_digits(match)
    )


def _is_valid_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_valid_iban(match: Column) -> Column:
    account = translate(match, " ", "")
    return length(account).between(15, 34) & passes_mod_97(account)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A confirmed match starts at `score`; `cues` nearby raise it."""

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...] = ()
    confirms: Callable[[Column], Column] = isnotnull


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "credit",
    "debit",
    "mastercard",
    "payment",
    "visa",
)
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# Kinds that are certain enough to stand at the default threshold whatever surrounds them.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("host", "ip"),
        _is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        0.85,
        _CARD_CONTEXT_WORDS,
        _card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _digit_count_validator(8, 15),
    ),
)

# The base kinds, bank accounts, and numbers that count only next to a cue.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.85,
        ("account", "bank", "iban", "transfer"),
        _is_valid_iban,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        0.4,
        _CARD_CONTEXT_WORDS,
        _card_validator(13, 15),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+][(0-9])(?:(?<=\()[0-9]{3}\)\x20?|(?<!\()[0-9]{2}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("social security", "ssn"),
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `personal_spans` (start, end, kind, score) and `masked_text` to rows with a `text`.

    Each kind takes its leftmost matches that do not overlap. One that fails its validator or scores
    under `min_score` is dropped, and no part of it is tried again. Spans of different kinds may
    overlap; they are sorted by position. Null and empty texts have no spans and stay as they are.
    Rows are read one by one, so ids and repeated rows do not matter.
    """
    proposed = concat(
        *(_scored_spans(empty_if_null("text"), each) for each in recognizers)
    )
    spans = sort_array(F.filter(proposed, lambda span: span["score"] >= min_score))
    found = docs.withColumn("personal_spans", spans)
    return found.withColumn(
        "masked_text", mask_spans(col("text"), col("personal_spans"))
    )


def _contains_any_word(surroundings: Column, words: Sequence[str]) -> Column:
    if not words:
        return lit(0)
    choices = "|".join(rf"\Q{word}\E" for word in words)
    return surroundings.rlike(rf"(?i)\b(?:{choices})\b").cast("int")


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """All matches of one kind; those that are not confirmed have a null score."""

    def scored(matches: Column, ends: Column) -> Column:
        def sides(end: Column, at: Column) -> Column:
            start = end - length(matches[at])
            before = greatest(start - _CHARS_BEFORE, lit(0)).alias(
                "start"
            ), start.alias("end")
            after = end.alias("start"), (end + _CHARS_AFTER).alias("end")
            return array(struct(*before), struct(*after))

        def span(context: Column, end: Column, at: Column) -> Column:
            nearby = concat_ws(" ", context[2 * at], context[2 * at + 1])
            bonus = _CUE_BONUS * _contains_any_word(nearby, recognizer.cues)
            score = (
                recognizer.score
                + bonus
                - _DOUBT_PENALTY * _contains_any_word(nearby, _NEGATIVE_CONTEXT_WORDS)
            )
            confirmed = when(recognizer.confirms(matches[at]), F.least(score, lit(1.0)))
            start = end - length(matches[at])
            return struct(start, end, lit(recognizer.kind), F.round(confirmed, 6))

        around = extract_span_texts(text, flatten(transform(ends, sides)))
        return let(
            around, lambda cut: transform(ends, lambda end, at: span(cut, end, at))
        )

    def placed(matches: Column, gaps: Column) -> Column:
        # The text alternates between gaps and matches, so their lengths add up to the offsets.
        steps = transform(matches, lambda match, at: length(gaps[at]) + length(match))
        return let(running_sum(steps), lambda ends: scored(matches, ends)).cast(
            _SCORED_SPANS_TYPE
        )

    def if_any(matches: Column) -> Column:
        spans = let(split(text, recognizer.pattern), lambda gaps: placed(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(
            array().cast(_SCORED_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), if_any)
