"""Join helpers that keep large tables in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so call it on small or materialized inputs.
    Beyond the bound the frame is returned unchanged and Spark plans a shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def shrink_to_keys(big: DataFrame, big_key: str, keys: DataFrame, key: str,
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` occurs in ``keys``: a semi join that broadcasts the
    (size-checked) key set, so the large table is filtered where it is read and never shuffled."""
    distinct_keys = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return big.join(broadcast_if_small(distinct_keys, max_rows),
                    F.col(big_key) == F.col("_k"), "left_semi")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a small intermediate that is read several times (reliable checkpoint)."""
    from reelrank.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
