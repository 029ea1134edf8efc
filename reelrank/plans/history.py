"""How ratings changed over time, and what was known of that when."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import daily as dl
from reelrank.sources.dumps import read_daily

#: Cost of a cut, in the noise of a series and the logarithm of its length.
CUT_COST = 3.0


def bitemporal_ratings(rows: DataFrame) -> DataFrame:
    """Each rating with the days it is valid for and the time over which exactly that was believed.

    ``rows`` are parsed daily rows, known from ``loaded_at`` on.  A day's rating is valid up to the
    title's next day with one, so a day that lands late shortens what was believed before.  A new day
    cuts at most one earlier day short, so the result grows with the rows.
    """
    versions = rows.groupBy("title_id", "dump_day", "loaded_at").agg(
        F.max(F.struct("line", "average_rating", "num_votes")).alias("rating"))
    # one entry for each calendar day with a rating of the title
    days = versions.groupBy("title_id", "dump_day").agg(F.min("loaded_at").alias("known")) \
        .groupBy("title_id").agg(F.array_sort(F.collect_list(F.struct("dump_day", "known"))).alias("days"))
    later = days.select("title_id", "days", F.posexplode("days").alias("_at", "day")) \
        .withColumn("later", F.slice("days", F.col("_at") + 2, F.greatest(F.size("days"), F.lit(1))))
    nothing = F.expr("cast(array() AS array<struct<dump_day: date, known: timestamp>>)")
    # of the later days, those known before every day between: each in its turn is the next day
    next_days = F.aggregate("later", nothing, lambda found, d: F.when(
        (F.size(found) == 0) | (d["known"] < F.element_at(found, -1)["known"]), F.concat(found, F.array(d))).otherwise(found))
    ends = later.withColumn("next", F.explode(next_days)).select(
        "title_id", F.col("day.dump_day").alias("dump_day"), F.greatest("next.known", "day.known").alias("loaded_at"),
        F.col("next.dump_day").alias("valid_to"))
    events = versions.withColumn("valid_to", F.lit(None).cast("date")).unionByName(ends, allowMissingColumns=True)
    up_to = Window.partitionBy("title_id", "dump_day").orderBy("loaded_at")
    known = events.select(
        "title_id", F.col("dump_day").alias("valid_from"), F.min("valid_to").over(up_to).alias("valid_to"), F.col("loaded_at").alias("known_from"),
        F.last("rating", ignorenulls=True).over(up_to).alias("rating")).select(
        "title_id", "valid_from", "valid_to", "known_from", "rating.average_rating", "rating.num_votes").distinct()
    told = Window.partitionBy("title_id", "valid_from").orderBy("known_from")
    belief = F.struct("valid_to", "average_rating", "num_votes")
    changes = known.withColumn("_before", F.lag(belief).over(told)).where(~belief.eqNullSafe(F.col("_before")))
    return changes.select("title_id", "valid_from", "valid_to", "known_from", F.lead("known_from").over(told).alias("known_to"),
                          "average_rating", "num_votes")


def ratings_bitemporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history of the daily ratings: what was believed at any moment about any day."""
    return bitemporal_ratings(dl.usable_rows(read_daily(spark, data_dir)))


def cuts(paces: np.ndarray) -> list[int]:
    """Where the runs after the first begin, if ``paces`` are cut into runs at the least cost.

    The cost is the squared distance of each pace from its run's mean, and for each cut a price that
    grows with the noise between neighbours.  Of equal costs the fewest cuts win, then the earliest.
    """
    n = len(paces)
    price = CUT_COST * np.log(n) * np.mean(np.diff(paces) ** 2) / 2 if n > 1 else 0.0
    centred = paces - paces.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])

    def spread(i: int) -> np.ndarray:
        """Cost of a run from ``i`` to each later end."""
        size = np.arange(1, n - i + 1)
        return np.maximum(squares[i + 1 :] - squares[i] - (sums[i + 1 :] - sums[i]) ** 2 / size, 0)

    least = np.zeros(n + 1)
    least[n] = -price
    for i in range(n - 1, -1, -1):
        least[i] = (spread(i) + price + least[i + 1 :]).min()
    allowed = least[0] * (1 + 1e-9) + n * (1e-12 * np.abs(paces).max()) ** 2
    # the least spread of each tail with no cut, one, two, ... until the whole is cheap enough
    tails = [np.array([spread(i)[-1] for i in range(n)] + [np.inf])]
    while tails[-1][0] + (len(tails) - 1) * price > allowed:
        tails.append(np.array([(spread(i) + tails[-1][i + 1 :]).min() for i in range(n)] + [np.inf]))
    found, at, spent = [], 0, (len(tails) - 1) * price
    for tail in tails[-2::-1]:
        ways = spread(at) + tail[at + 1 :]
        end = int(np.argmax(spent + ways <= max(allowed, spent + ways.min())))
        spent += spread(at)[end]
        at += end + 1
        found.append(at)
    return found


def pace_changes(kept: DataFrame) -> DataFrame:
    """``title_id, jump_day, pace_before, pace_after`` for each day on which a title's vote growth
    changed its pace.  ``kept`` has one row per title and ``dump_day``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for title, series in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                paces = np.array([p["pace"] for p in series])
                ends = [0, *cuts(paces), len(paces)]
                means = [float(paces[a:b].mean()) for a, b in zip(ends, ends[1:])]
                found += [(title, series[at]["dump_day"], *around) for at, around in zip(ends[1:-1], zip(means, means[1:]))]
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = pa.string(), pa.date32(), pa.float64(), pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["title_id", "jump_day", "pace_before", "pace_after"])

    by_day = Window.partitionBy("title_id").orderBy("dump_day")
    pace = (F.lead("num_votes").over(by_day) - F.col("num_votes")) / F.datediff(F.lead("dump_day").over(by_day), "dump_day")
    # a title has one pace for each calendar day at most
    series = kept.select("title_id", "dump_day", pace.alias("pace")).where("pace IS NOT NULL").groupBy("title_id") \
        .agg(F.array_sort(F.collect_list(F.struct("dump_day", "pace"))).alias("series")).where(F.size("series") >= 3)
    return series.mapInArrow(rows, "title_id string, jump_day date, pace_before double, pace_after double")


def vote_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a title's vote growth changed its pace: releases, awards, campaigns."""
    return pace_changes(dl.kept_rows(read_daily(spark, data_dir)))
