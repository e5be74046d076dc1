"""Formatting conversations of typed content parts for training, with built-in functions only.

A turn reads `<turn><role>user</role>content</turn>` and ends with a line feed. Its parts follow one
another on separate lines: a text as itself, an attachment as a placeholder such as `<image:1>`.
Where a text or role would spell one of these tags, a backslash goes behind the `<`. Nothing else
changes, and `unescape` restores the original.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tickloom.llm.columns import extract_span_texts, empty_if_null, running_sum

PARTS_TYPE = (
    "array<struct<kind:string,text:string,"
    "uri:string,width:int,height:int,seconds:double,pages:int>>"
)
ATTACHMENT_KINDS = ("image", "audio", "document")
SEGMENT_TURNS = 1024

_OPEN = "<turn><role>"
_ROLE_END = "</role>"
_CLOSE = "</turn>\n"
_SPECIAL_TOKENS_PER_TURN = 3
_TAG_LOOKAHEAD_PATTERN = f"(?=/?(?:turn|role)>|(?:{'|'.join(ATTACHMENT_KINDS)}):)"


def escape_template_tags(text: Column) -> Column:
    """`text` without any tag of the template, by one more backslash behind each tag's `<`."""
    return regexp_replace(text, rf"<(\\*+){_TAG_LOOKAHEAD_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return regexp_replace(text, rf"<\\(\\*+){_TAG_LOOKAHEAD_PATTERN}", "<$1")


@dataclass(frozen=True)
class TokenCountVisitor:
    """Says how many tokens each kind of part expands to. Subclass it for another model.

    An attachment of unknown size counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        """An estimate that needs no vocabulary: one token per word and per other visible sign."""
        return regexp_count(part["text"], lit(r"[\p{L}\p{M}\p{N}]++|\S"))

    def image(self, part: Column) -> Column:
        """One token per patch."""
        across, down = (
            self._units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return across * down

    def audio(self, part: Column) -> Column:
        """A fixed rate for every second begun."""
        return self._units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        """A fixed number per page."""
        return self._units(part["pages"]) * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """The tokens of a part of any kind."""
        tokens = self.text(part)
        for kind in ATTACHMENT_KINDS:
            tokens = when(part["kind"] == kind, getattr(self, kind)(part)).otherwise(
                tokens
            )
        return coalesce(tokens, lit(0)).cast("long")

    @staticmethod
    def _units(amount: Column) -> Column:
        return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")


def text_to_parts(text: Column) -> Column:
    """A plain text as content of a single part."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(PARTS_TYPE)


def get_segment_index(turn: Column, segment_turns: int = SEGMENT_TURNS) -> Column:
    """The segment of its conversation in which `format_conversations` puts a turn number."""
    return floor(turn / segment_turns)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: TokenCountVisitor = TokenCountVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and content: `parts` (see `PARTS`), or else `text`.

    Returns only these columns, with one row for every `segment_turns` turn numbers that occur in a
    conversation, so that an endless one is never gathered whole:

    * `conv_id`, `segment` (from 0), `n_turns` and `formatted`;
    * `loss_spans`, the spans of `formatted` that hold the texts of `trained_role`;
    * `attachments` in placeholder order: `kind`, `uri`, `tokens`, and the placeholder's span;
    * `n_tokens`, with every placeholder expanded.

    Null texts and roles are empty, null content has no parts, and a part of unknown kind is a text.
    Rows without a turn number come last, in the null segment. Ties go by role and then by content,
    and repeated rows are repeated turns. Rows without a `conv_id` form one conversation.
    """
    parts = (
        text_to_parts(empty_if_null("text"))
        if parts is None
        else parts.cast(PARTS_TYPE)
    )
    content = coalesce(parts, array().cast(PARTS_TYPE)).alias("parts")
    row = struct("turn", empty_if_null("role").alias("role"), content)
    grouped = turns.groupBy(
        "conv_id", get_segment_index(col("turn"), segment_turns).alias("segment")
    )
    segments = grouped.agg(sort_array(collect_list(row)).alias("turns"))

    pieces, shown = col("pieces"), col("shown")
    numbers = running_sum(
        transform(pieces, lambda piece: piece["kind"].isNotNull().cast("int"))
    )

    def show(piece: Column, number: Column) -> Column:
        placeholder = concat(lit("<"), piece["kind"], lit(":"), number, lit(">"))
        return coalesce(placeholder, piece["text"])

    def place(end: Column, at: Column) -> Column:
        return (
            pieces[at].withField("start", end - length(shown[at])).withField("end", end)
        )

    def fields(chosen: Column, *names: str) -> Column:
        return transform(
            chosen, lambda piece: struct(*(piece[n].alias(n) for n in names))
        )

    flattened = flatten(
        transform("turns", lambda turn: _pieces(turn, visitor, trained_role))
    )
    ends = running_sum(transform(shown, lambda text: length(text)))
    attached = F.filter(pieces, lambda piece: piece["kind"].isNotNull())
    tokens = aggregate(
        pieces["tokens"], lit(0).cast("long"), lambda total, more: total + more
    )
    return (
        segments.withColumn("pieces", flattened)
        .withColumn("shown", zip_with(pieces, numbers, show))
        .withColumn("pieces", transform(ends, place))
        .select(
            "conv_id",
            "segment",
            size("turns").cast("long").alias("n_turns"),
            array_join(shown, "").alias("formatted"),
            fields(F.filter(pieces, lambda p: p["trained"]), "start", "end").alias(
                "loss_spans"
            ),
            fields(attached, "kind", "uri", "tokens", "start", "end").alias(
                "attachments"
            ),
            tokens.alias("n_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn of a formatted conversation, unescaped."""

    def turn(marked: Column) -> Column:
        halves = split(substr(marked, lit(len(_OPEN) + 1)), _ROLE_END)
        return struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), turn)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return transform(extract_span_texts(formatted, loss_spans), unescape)


def _build_fragment(text: Column, tokens: Column, **others: Column) -> Column:
    """A stretch of the output. Only attachments have a `kind`."""
    absent = lit(None).cast("string")
    given = {"text": text, "tokens": tokens.cast("long")}
    values = given | {"trained": lit(False), "kind": absent, "uri": absent} | others
    return struct(*(value.alias(name) for name, value in values.items()))


def _pieces(turn: Column, visitor: TokenCountVisitor, trained_role: str) -> Column:
    """One turn as a flat list of template marks, texts and attachments."""

    def visit(part: Column, at: Column) -> Column:
        kind = when(part["kind"].isin(*ATTACHMENT_KINDS), part["kind"])
        content = _build_fragment(
            escape_template_tags(coalesce(part["text"], lit(""))),
            visitor.visit(part),
            trained=kind.isNull() & (turn["role"] == trained_role),
            kind=kind,
            uri=part["uri"],
        )
        return array(_build_fragment(when(at > 0, "\n").otherwise(""), lit(0)), content)

    head = concat(lit(_OPEN), escape_template_tags(turn["role"]), lit(_ROLE_END))
    overhead = visitor.visit(text_to_parts(turn["role"])[0]) + _SPECIAL_TOKENS_PER_TURN
    body = flatten(transform(turn["parts"], visit))
    return concat(
        array(_build_fragment(head, overhead)),
        body,
        array(_build_fragment(lit(_CLOSE), lit(0))),
    )
