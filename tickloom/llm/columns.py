"""Column expressions on texts, spans and arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_if_null(name: str) -> Column:
    """The string column `name`, with the empty string for null."""
    return coalesce(col(name), lit(""))


def hash_text(text: Column) -> Column:
    """Sixteen bytes that stand for a text in joins and groups."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once; a lambda would compute it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of non-negative numbers under an associative `merge`.

    Strides double, so n values take n log n steps; appending to an array in a fold would take n².
    """

    def widen(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, at: merge(coalesce(get(totals, at - stride), lit(0)), total),
        )

    def scan(start: Column) -> Column:
        last_step = floor(log2(greatest(size(start), lit(1))))
        return aggregate(sequence(lit(0), last_step), start, widen)

    return let(values, scan)


def running_sum(values: Column) -> Column:
    """Running sums of non-negative numbers."""
    return prefix_scan(values, lambda earlier, later: earlier + later)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The text under each span. UTF-32 makes a cut cost its own length instead of its offset."""

    def cut(wide: Column, span: Column) -> Column:
        piece = substring(
            wide, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return decode(concat(lit(_UTF32_BOM), piece), "UTF-32")

    return let(
        encode(text, "UTF-32"), lambda wide: transform(spans, lambda s: cut(wide, s))
    )


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column], Column]
) -> Column:
    """`text` with `filler(span)` in place of each span; the spans are sorted by their start.

    Spans that overlap go together and leave the filler of the first. A text without spans stays as
    it is, also a null one.
    """

    def rebuild(reach: Column) -> Column:
        def gap(start: Column, at: Column) -> Column:
            end = coalesce(get(spans, at)["start"], length(text))
            return struct(start.alias("start"), greatest(start, end).alias("end"))

        def followed(kept: Column, at: Column) -> Column:
            span = get(spans, at)
            return concat_ws("", kept, when(span["start"] >= reach[at], filler(span)))

        return array_join(
            transform(extract_span_texts(text, transform(reach, gap)), followed), ""
        )

    reach = prefix_scan(array_prepend(spans["end"], 0), greatest)
    return when(size(spans) > 0, let(reach, rebuild)).otherwise(text)


def remove_spans(text: Column, spans: Column) -> Column:
    """`text` without what lies under the sorted spans."""
    return replace_spans(text, spans, lambda span: lit(""))


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with a mark such as `[EMAIL]`, after its `kind`, in place of each sorted span."""
    return replace_spans(
        text, spans, lambda span: format_string("[%s]", upper(span["kind"]))
    )
