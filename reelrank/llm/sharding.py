"""Shards by jump consistent hashing, in column expressions only.

A key's shard follows from the key and the number of shards: no ring table, no state.  Each key
has its own fixed sequence of jumps 0 < j1 < j2 < ...; its shard is the last jump below the shard
count.  Appending a shard therefore moves only the keys whose next jump is that shard, about one
in n + 1, and moves them nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Keys are ordered within a shard in so many slices, so no task holds a whole shard.
SLICE_BITS = 12
_DIRECT_STEPS = 64


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard (0 to ``n_shards - 1``) of ``key``; NULL is a key like any other."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11).cast("double") + 1) / float(1 << 53)
        return F.least(F.floor((at + 1) / draw), F.lit(n_shards)).cast("long")

    def step(state: Column, _: Column) -> Column:
        following = state["following"]
        return F.when(following < n_shards,
                      F.struct(following.alias("shard"), jump(following).alias("following"))).otherwise(state)

    zero = F.lit(0).cast("long")
    state = F.struct(zero.alias("shard"), jump(zero).alias("following"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(n_shards, _DIRECT_STEPS))), state, step)
    if n_shards > _DIRECT_STEPS:  # a key rarely jumps this often; those that do go on to the end
        state = F.when(state["following"] < n_shards,
                       F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), state, step)).otherwise(state)
    return state["shard"].cast("int")


def with_slots(df: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap, by hash slices of the key.

    Slices are counted first; a row's slot is its slice's first slot plus its place in the slice.
    The counts are at most 2**SLICE_BITS rows a shard.
    """
    order = F.xxhash64(F.col(key), F.lit("slot"))
    sliced = df.withColumns({"_order": order,
                             "_slice": F.shiftrightunsigned(order, 64 - SLICE_BITS).cast("int")})
    before = Window.partitionBy(shard).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sliced.groupBy(shard, "_slice").count().select(
        F.col(shard).alias("_s"), F.col("_slice").alias("_b"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    rest = [c for c in df.columns if c not in (shard, key)]
    within = Window.partitionBy(shard, "_slice").orderBy("_order", key, *rest)
    placed = sliced.withColumn("_place", F.row_number().over(within))
    return placed.join(firsts, (F.col(shard) == F.col("_s")) & (F.col("_slice") == F.col("_b"))) \
        .select(*df.columns, (F.col("_first") + F.col("_place") - 1).cast("long").alias(slot))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document's shard, its slot there, and its shard once one more is appended.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum, for checking
    written shards.  A NULL text counts as empty; documents with one id share a shard.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), n_shards).alias("shard"))
    return with_slots(rows, "shard", "doc_id").withColumn(
        "grown_shard", jump_shard(F.col("doc_id"), n_shards + 1))


def write_shards(df: DataFrame, key: str, n_shards: int, path: str) -> None:
    """Write ``df`` as Parquet, a folder ``shard=N`` for each shard."""
    df.withColumn("shard", jump_shard(F.col(key), n_shards)).write.partitionBy("shard").parquet(path)
