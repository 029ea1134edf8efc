"""The clean reading: validated, deduplicated dump tables.

A data line is valid when it has exactly its dump's field count (a trailing tab counts as an empty
field), a non-empty id and, for ratings, a signed decimal rating and a digits-only vote count
that fits in 32 bits.  ``\\N`` and empty fields become NULL and lists are split on commas.

Deduplication keeps, per id, the greatest valid line in code-point order.  It is a single
``groupBy(id).max(line)`` with a map-side partial aggregate, so an id repeated many times is
collapsed before the shuffle; the winning line is then parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.lines import field, is_data, null_if_missing, split_all, split_list
from reelrank.functions.numbers import is_strict_decimal, is_vote_count
from reelrank.schemas import CREW_SPEC, PEOPLE_SPEC, RATING_SPEC, TITLE_SPEC, DumpSpec

REASONS = ("too_few_fields", "too_many_fields", "empty_id", "bad_rating", "bad_votes")


def _reason(spec: DumpSpec, parts: Column) -> Column:
    n = F.size(parts)
    reason = (F.when(n < spec.field_count, F.lit("too_few_fields"))
              .when(n > spec.field_count, F.lit("too_many_fields"))
              .when(field(parts, 1) == "", F.lit("empty_id")))
    for position, name in enumerate(spec.fields, start=1):
        kind = spec.numeric_type(name)
        if kind == "double":
            reason = reason.when(~is_strict_decimal(field(parts, position)), F.lit("bad_rating"))
        elif kind == "int":
            reason = reason.when(~is_vote_count(field(parts, position)), F.lit("bad_votes"))
    return reason


def validate(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """Data lines with ``reason`` (NULL when valid) and ``id`` (the first field)."""
    parts = split_all(F.col("line"))
    return (lines.where(is_data(F.col("line")))
            .select("line", _reason(spec, parts).alias("reason"), field(parts, 1).alias("id")))


def valid_lines(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """``id, line`` for every valid data line occurrence."""
    return validate(lines, spec).where(F.col("reason").isNull()).select("id", "line")


def clean_rejects(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    return (validate(lines, spec).where(F.col("reason").isNotNull())
            .select(F.lit(spec.table).alias("table_name"), "line", "reason"))


def typed_fields(spec: DumpSpec, line: Column) -> list[Column]:
    """Clean typed columns parsed from a valid line."""
    parts = split_all(line)
    out = []
    for position, name in enumerate(spec.fields, start=1):
        text = field(parts, position)
        kind = spec.numeric_type(name)
        if name in spec.list_fields:
            col = split_list(text)
        elif kind is not None:
            col = text.try_cast(kind)
        else:
            col = null_if_missing(text) if position > 1 else text
        out.append(col.alias(name))
    return out


def winning_lines(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """``id, line``: the greatest valid line of each id."""
    return valid_lines(lines, spec).groupBy("id").agg(F.max("line").alias("line"))


def read_clean(lines: DataFrame, spec: DumpSpec, keys: DataFrame | None = None,
               key_col: str | None = None) -> DataFrame:
    """One typed row per distinct valid id.

    With ``keys``, only ids occurring in ``keys[key_col]`` are kept.  That filter is a semi join
    on the deduplication's grouping key, which Spark pushes below the aggregate: lines are
    filtered (against a size-checked broadcast of the keys) where they are read, and only the
    matching lines are shuffled for deduplication.
    """
    winners = winning_lines(lines, spec)
    if keys is not None:
        from reelrank.operators.joins import shrink_to_keys

        winners = shrink_to_keys(winners, "id", keys, key_col or spec.id_field)
    fields = typed_fields(spec, F.col("line"))
    return winners.select(F.col("id").alias(spec.id_field), *fields[1:])


def clean_titles(lines: DataFrame) -> DataFrame:
    return read_clean(lines, TITLE_SPEC)


def clean_ratings(lines: DataFrame) -> DataFrame:
    return read_clean(lines, RATING_SPEC)


def clean_crew(lines: DataFrame) -> DataFrame:
    return read_clean(lines, CREW_SPEC)


def clean_people(lines: DataFrame) -> DataFrame:
    return read_clean(lines, PEOPLE_SPEC)
