"""The literal reading: dump lines parsed the way the original report job parses them.

That job loads each dump with a comma-delimited CSV reader and keeps column 0, so every line is
cut at its first comma.  It then splits on tabs with Java's ``split`` (trailing empty fields
dropped), pads missing trailing fields, never splits lists, and fails on lines with too many
fields or a bad number.  Here each rule is a column expression, so the whole reading is one
projection and one filter that Catalyst fuses with the scan; rejected lines are kept with a
reason instead of killing the job (``strict=True`` restores the failure).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.lines import (
    cut_at_first_comma, field, is_data, split_dropping_trailing,
)
from reelrank.functions.numbers import parse_loose_double, parse_loose_int
from reelrank.schemas import CREW_SPEC, PEOPLE_SPEC, RATING_SPEC, TITLE_SPEC, DumpSpec


class RejectedLineError(ValueError):
    """A strict reading met a line the literal reading rejects."""


def _typed_field(spec: DumpSpec, parts: Column, position: int, name: str) -> Column:
    text = field(parts, position)
    kind = spec.numeric_type(name)
    if kind == "double":
        return F.when(text.isNull(), F.lit(0.0)).otherwise(parse_loose_double(text))
    if kind == "int":
        return F.when(text.isNull(), F.lit(0)).otherwise(parse_loose_int(text))
    if name in spec.wrapped_fields:
        # The whole field wrapped as a one-element list; a missing field gives [""].
        return F.array(F.coalesce(text, F.lit("")))
    return F.coalesce(text, F.lit(""))


def _reason(spec: DumpSpec, parts: Column) -> Column:
    n = F.size(parts)
    reason = F.when(n > spec.field_count, F.lit("too_many_fields"))
    for position, name in enumerate(spec.fields, start=1):
        kind = spec.numeric_type(name)
        if kind is None:
            continue
        text = field(parts, position)
        parsed = parse_loose_double(text) if kind == "double" else parse_loose_int(text)
        label = "bad_rating" if kind == "double" else "bad_votes"
        reason = reason.when(text.isNotNull() & parsed.isNull(), F.lit(label))
    return reason


def parse_coded(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """Data lines of one dump with the literal reading's fields and a ``reason`` (NULL when accepted)."""
    parts = split_dropping_trailing(cut_at_first_comma(F.col("line")))
    parsed = (
        lines.where(is_data(F.col("line")))
        .select("line", parts.alias("_parts"))
    )
    cols = [_typed_field(spec, F.col("_parts"), i, name).alias(name)
            for i, name in enumerate(spec.fields, start=1)]
    return parsed.select("line", _reason(spec, F.col("_parts")).alias("reason"), *cols)


def read_coded(lines: DataFrame, spec: DumpSpec, strict: bool = False) -> DataFrame:
    """Accepted rows of the literal reading, one per data line, repeats kept."""
    parsed = parse_coded(lines, spec)
    if strict:
        require_accepted(parsed, spec)
    return parsed.where(F.col("reason").isNull()).select(*spec.fields)


def coded_rejects(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """``table_name, line, reason`` for every data line the literal reading rejects."""
    return (parse_coded(lines, spec).where(F.col("reason").isNotNull())
            .select(F.lit(spec.table).alias("table_name"), "line", "reason"))


def require_accepted(parsed: DataFrame, spec: DumpSpec) -> None:
    """Raise naming one rejected line, if any exists (reads at most one row back)."""
    bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").limit(1).collect()
    if bad:
        raise RejectedLineError(f"{spec.table}: {bad[0]['reason']} in line {bad[0]['line']!r}")


def coded_titles(lines: DataFrame, strict: bool = False) -> DataFrame:
    return read_coded(lines, TITLE_SPEC, strict)


def coded_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    return read_coded(lines, RATING_SPEC, strict)


def coded_crew(lines: DataFrame, strict: bool = False) -> DataFrame:
    return read_coded(lines, CREW_SPEC, strict)


def coded_people(lines: DataFrame, strict: bool = False) -> DataFrame:
    return read_coded(lines, PEOPLE_SPEC, strict)
