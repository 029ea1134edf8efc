import zlib
from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm import sharding


def test_appending_a_shard_moves_keys_only_there(spark):
    keys = spark.range(20_000).select(*[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8, 9, 100, 101)])
    rows = keys.collect()
    assert {r.s1 for r in rows} == {0}
    for n in (7, 8, 100):
        moved = [r for r in rows if r[f"s{n}"] != r[f"s{n + 1}"]]
        assert all(r[f"s{n + 1}"] == n for r in moved)
        assert abs(len(moved) / 20_000 - 1 / (n + 1)) < 0.02
        assert set(Counter(r[f"s{n}"] for r in rows)) == set(range(n))


def test_slots_are_gapless_and_rows_unchanged(spark, tables):
    docs = [(i, "é" * (i % 5)) for i in range(500)] + [(3, "x"), (3, "x"), (None, None), (None, "y")]
    folder = tables(documents=(docs, "doc_id long, text string"))
    rows = sharding.sharded_documents(spark, folder).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1


def test_empty_table_and_written_shards(spark, tables, tmp_path):
    folder = tables(documents=([], "doc_id long, text string"))
    assert sharding.sharded_documents(spark, folder).count() == 0
    sharding.write_shards(spark.range(100), "id", 4, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.where(F.col("shard") != sharding.jump_shard(F.col("id"), 4)).count() == 0
    assert back.count() == 100
