"""Bounded-error summaries computed in one pass over the data.

``heavy_hitters`` is the Misra-Gries frequent-items summary: each task keeps at most k counters
for its partition (a pandas dictionary, reduced whenever it outgrows k), the per-task summaries
are combined with a sum by item, and the combined summary is reduced once more to k counters by
subtracting its (k+1)-th largest count.  Summaries are mergeable this way, and every estimate is
below the true count by at most total / (k + 1).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize


# Ship this module's functions to Python workers by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c - cut > 0}


def _partition_summary(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            for item, c in items.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 2 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        rows = [(item, c, 0) for item, c in counts.items()]
        rows.append((None, 0, total))
        yield pd.DataFrame(rows, columns=["item", "count", "total"])
    return summarize


def heavy_hitters(items: DataFrame, column: str, phi: float, eps: float | None = None) -> DataFrame:
    """Items holding at least ``phi`` of all rows, with estimated counts.

    With ``eps`` (default ``min(0.001, phi / 10)``) every item with a share of at least ``phi`` is
    reported, none below ``phi - eps``, and each estimate is within ``eps * total`` below the truth.
    """
    eps = eps if eps is not None else min(0.001, phi / 10.0)
    k = int(math.ceil(1.0 / eps))
    summaries = items.select(F.col(column).cast("string").alias("item")).where(
        F.col("item").isNotNull()).mapInPandas(
        _partition_summary(k), "item string, count long, total long")
    combined = materialize(summaries.groupBy("item").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")))
    all_items = combined.where(F.col("item").isNull()) \
        .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n")).collect()[0]["n"]
    counters = combined.where(F.col("item").isNotNull())
    # The (k+1)-th largest combined count is subtracted from every counter (k+1 values read back).
    top_counts = [r["count"] for r in
                  counters.orderBy(F.desc("count")).limit(k + 1).select("count").collect()]
    cut = top_counts[k] if len(top_counts) > k else 0
    estimated = counters.select("item", (F.col("count") - F.lit(cut)).alias("est"))
    return estimated.where(F.col("est") >= F.lit((phi - eps) * all_items)).select(
        F.col("item").alias(column), F.col("est").cast("long").alias("est_count"))
