"""Vote-weighted ranking.

score = round((num_votes / baseline) * average_rating, 2), with the baseline itself rounded to two
places first and both roundings half to even.  Two baselines exist:

* running: the mean votes of eligible titles of the same type rated at or below this title
  (ties included), which is what an ordered window with its default RANGE frame computes;
* global: one mean per type over all its eligible titles.

Neither is computed with a window over the eligible titles themselves, which would put every
title of a type into one task.  Both aggregate first (per type and rating value for the running
form, per type for the global form), so the heavy work is a map-side partial aggregate and only a
table of (type, rating) groups meets a window.  That table is joined back on its keys and is
small enough for Spark's runtime broadcast check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import round_half_even
from reelrank.session import checkpoint_root

# Titles need strictly more than this many votes to be ranked.
MIN_VOTES = 50
# Above this many rows a top-N is not broadcast into joins.
BROADCAST_ROW_LIMIT = 100_000


def eligible_titles(titles: DataFrame, ratings: DataFrame, title_type: str | None,
                    min_votes: int = MIN_VOTES, materialized: bool = True) -> DataFrame:
    """Titles of one type (all types when None) joined to ratings with more than ``min_votes``.

    The result is written once (reliable checkpoint) because the baseline reads it twice; it is
    the filtered, joined subset, far smaller than the dumps it comes from.
    """
    t = titles if title_type is None else titles.where(F.col("title_type") == F.lit(title_type))
    r = ratings.where(F.col("num_votes") > F.lit(min_votes))
    joined = t.join(r, "title_id", "inner")
    if not materialized:
        return joined
    from reelrank.operators.joins import materialize

    return materialize(joined)


def with_running_baseline(df: DataFrame, group: str = "title_type",
                          rating: str = "average_rating", votes: str = "num_votes") -> DataFrame:
    """Add ``baseline``: rounded mean votes of rows in the same group rated at or below this row.

    ``df`` should be materialized (it is read twice).  The per (group, rating) table is small —
    one row per distinct rating value of a type — and is joined back through a size-checked
    broadcast, so the eligible rows are never shuffled by group.
    """
    from reelrank.operators.joins import broadcast_if_small

    per_value = df.groupBy(group, rating).agg(
        F.sum(votes).alias("_votes"), F.count(F.lit(1)).alias("_rows"))
    frame = (Window.partitionBy(group).orderBy(rating)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = per_value.select(
        group, rating,
        round_half_even(F.sum("_votes").over(frame).cast("double")
                        / F.sum("_rows").over(frame)).alias("baseline"))
    return df.join(broadcast_if_small(cumulative), [group, rating], "inner")


def with_global_baseline(df: DataFrame, group: str = "title_type",
                         votes: str = "num_votes", single_group: bool = False) -> DataFrame:
    """Add ``baseline``: rounded mean votes over all rows of the same group.

    ``df`` should be materialized (it is read twice).  The per-group table (one row per title
    type) is joined back by broadcast: directly when ``df`` holds a single group (one row), else
    after a size check.
    """
    from reelrank.operators.joins import broadcast_if_small

    per_group = df.groupBy(group).agg(round_half_even(F.avg(votes)).alias("baseline"))
    small = F.broadcast(per_group) if single_group else broadcast_if_small(per_group)
    return df.join(small, group, "inner")


def with_score(df: DataFrame) -> DataFrame:
    score = round_half_even((F.col("num_votes") / F.col("baseline")) * F.col("average_rating"))
    return df.withColumn("score", score)


def ranking_order(extra: Sequence[str] = ()) -> list[Column]:
    """Score descending, then title id ascending, then any further columns for a total order."""
    return [F.desc("score"), F.asc("title_id")] + [F.asc_nulls_first(c) for c in extra]


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1; no rows when ``n <= 0``.

    ``orderBy().limit()`` plans as a per-partition top-N followed by a merge of at most
    ``n`` rows per partition, so the full input is never sorted or moved to one task.
    """
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1 within the group.

    A ``row_number() <= n`` filter lets Spark insert a partial window-group limit before the
    shuffle, so a hot group is cut to ``n`` rows per input partition before it moves.
    """
    if n <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def may_broadcast_rows(n: int) -> bool:
    """Whether a result bounded by ``n`` rows is small enough to broadcast."""
    return 0 <= n <= BROADCAST_ROW_LIMIT


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast only for a side whose row count is bounded by ``row_bound``."""
    return F.broadcast(df) if may_broadcast_rows(row_bound) else df


def count_below(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """For each distinct ``value``: how many rows have a strictly smaller value, and how many
    have this value.  Exact and without a single-task window: distinct values are range
    partitioned, each partition numbers its own values, and a prefix sum over the per-partition
    totals (one row per partition) supplies each partition's offset.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if partitions is not None:
        counts = counts.repartitionByRange(partitions, value)
    else:
        counts = counts.repartitionByRange(value)
    # Written once: evaluated again, range partitioning may cut elsewhere and renumber the parts.
    checkpoint_root(df.sparkSession)
    counts = counts.withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = counts.groupBy("_part").agg(F.sum("_n").alias("_part_n"))
    offsets = totals.select("_part", F.coalesce(F.sum("_part_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    # One row per range partition.
    return counts.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_offset") + F.col("_before")).alias("below"), F.col("_n").alias("rows"))
