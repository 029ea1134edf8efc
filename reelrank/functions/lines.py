"""Column expressions over raw dump lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schemas import HEADER_IDS, NULL_MARKER


def first_field(line: Column) -> Column:
    """Text before the first tab (the whole line when it has none)."""
    return F.substring_index(line, "\t", 1)


def is_blank(line: Column) -> Column:
    return line == F.lit("")


def is_header(line: Column) -> Column:
    return first_field(line).isin(*HEADER_IDS)


def is_data(line: Column) -> Column:
    """Neither blank nor a header line."""
    return ~is_blank(line) & ~is_header(line)


def line_kind(line: Column) -> Column:
    return (F.when(is_blank(line), "blank").when(is_header(line), "header").otherwise("data"))


def split_all(text: Column) -> Column:
    """Tab-separated parts, keeping empty trailing parts (``a\\tb\\t`` has three)."""
    return F.split(text, "\t", -1)


def split_dropping_trailing(text: Column) -> Column:
    """Tab-separated parts with trailing empty parts dropped, like Java's ``String.split``.

    A text that is empty or only tabs still yields one empty part, so every line keeps an id field.
    """
    return F.split(F.regexp_replace(text, "\t+$", ""), "\t", -1)


def cut_at_first_comma(line: Column) -> Column:
    """Text before the first comma: what a comma-delimited CSV reader keeps as column 0."""
    return F.substring_index(line, ",", 1)


def field(parts: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a parts array, NULL when the line is too short."""
    return F.get(parts, position - 1)


def null_if_missing(value: Column) -> Column:
    """``\\N`` and the empty string become NULL."""
    return F.when(value.isNull() | (value == "") | (value == NULL_MARKER), None).otherwise(value)


def split_list(value: Column) -> Column:
    """A comma list as an array in file order with empty entries dropped; NULL for ``\\N`` or ''."""
    v = null_if_missing(value)
    return F.when(v.isNull(), None).otherwise(F.array_remove(F.split(v, ",", -1), ""))
