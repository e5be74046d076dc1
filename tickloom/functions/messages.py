"""Parsing of `tag=value` messages.

Trailing separators are ignored. Every token must contain an `=` followed by a character other than
`=`; otherwise the whole line is malformed. The tag is the text before the first `=`, and the value
runs from there to the next `=` or the end of the token.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)


def strip_trailing_separators(line: Column, separator: str) -> Column:
    """Remove trailing separators from the line."""
    return rtrim(line, lit(separator))


def is_blank(line: Column, separator: str) -> Column:
    """Check whether the line contains only separators, making it well formed but without tags."""
    return coalesce(
        (line != "") & (strip_trailing_separators(line, separator) == ""), lit(False)
    )


def has_tags(line: Column, separator: str) -> Column:
    """Check whether the line is well formed and not blank."""
    escaped_sep = re.escape(separator)
    malformed_token_pattern = f"{escaped_sep}[^={escaped_sep}]*+=*+{escaped_sep}"
    padded_line = concat(
        lit(separator), strip_trailing_separators(line, separator), lit(separator)
    )
    return line.isNotNull() & ~padded_line.rlike(malformed_token_pattern)


def split_tokens(line: Column, separator: str) -> Column:
    """Split a well-formed, non-blank line into tokens, preserving their order."""
    return split(strip_trailing_separators(line, separator), re.escape(separator))


def layout(line: Column, separator: str) -> Column:
    """Strip the values from the line, leaving only tags and separators."""
    return regexp_replace(line, f"=[^{re.escape(separator)}]*+", "")


def extract_tags(line: Column, separator: str) -> Column:
    """Return the tag of each token, in the same order as `split_tokens`."""
    return split(
        layout(strip_trailing_separators(line, separator), separator),
        re.escape(separator),
    )


def extract_token_tag(token: Column) -> Column:
    """Return the tag of a well-formed token."""
    return substring_index(token, "=", 1)


def token_value(token: Column) -> Column:
    """Return the value of a well-formed token."""
    return substring_index(substring_index(token, "=", 2), "=", -1)


def build_last_value_map(tokens: Column, tags: Column) -> Column:
    """Map each tag to its last value in O(n log n), given parallel `tokens` and `tags` arrays."""

    def deduplicate_tags(sorted_tags: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~entry["tag"].eqNullSafe(get(sorted_tags, index + 1)["tag"])

        last_entries = F.filter(sorted_tags, is_last_occurrence)
        return transform(
            last_entries,
            lambda entry: struct(entry["tag"], token_value(tokens[entry["at"]])),
        )

    sorted_tags = sort_array(
        transform(tags, lambda tag, index: struct(tag.alias("tag"), index.alias("at")))
    )
    # Wrap in a single-element array so the sort is evaluated once rather than once per entry.
    deduplicated_map = map_from_entries(
        transform(array(sorted_tags), deduplicate_tags)[0]
    )
    direct_map = map_from_arrays(tags, transform(tokens, token_value))
    return when(size(array_distinct(tags)) == size(tags), direct_map).otherwise(
        deduplicated_map
    )


def extract_last_value(line: Column, tag: str, separator: str) -> Column:
    """Return the last value of `tag` in a well-formed line, or null if the tag is absent.

    Uses a substring search to avoid building a token array or map for unused tags.
    """
    padded_line = concat(lit(separator), line)
    tag_prefix = f"{separator}{tag}="
    raw_value = substring_index(
        substring_index(padded_line, tag_prefix, -1), separator, 1
    )
    return when(padded_line.contains(tag_prefix), substring_index(raw_value, "=", 1))
