"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

For an anchor vector and one of its positives, a hard negative has another label and a score in a
window below the positive's.  Rows are dealt into blocks.  In each block every dimension has a list
of its rows sorted by their component, which an anchor reads from the end that its own component's
sign favours.  Rows met in any list are scored in full.  What the next entries of all lists would
add up to bounds the score of every row not met yet, so reading stops once that bound lies strictly
below what each window still lacks.  The best rows of all blocks are then merged.

Components are scaled to integers first, so scores are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50 to 95 percent of the positive.
FROM_PERCENT, TO_PERCENT = 50, 95
BLOCK_ROWS = 4096
#: Entries of each list that are read at first; then as many again as before.
FIRST_DEPTH = 32
_LEAST, _MOST = -(1 << 62), 1 << 62

FOUND = "anchor_id long, window_id long, vec_id long, score long"


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """One row a vector, shorter ones filled up with zeros, for columns whose vectors are multiplied."""
    vectors = [c.combine_chunks() for c in columns]
    values = [v.flatten().to_numpy() for v in vectors]
    sizes = [v.value_lengths().to_numpy() for v in vectors]
    width = max(int(s.max(initial=0)) for s in sizes)
    largest = max(int(np.abs(v).max(initial=0)) for v in values)
    # sums of so small products are exact in floating point, which is faster
    kind = np.float64 if width * largest ** 2 < 1 << 53 else np.int64
    out = []
    for own, size in zip(values, sizes, strict=True):
        out.append(np.zeros((len(size), width), kind))
        out[-1][np.arange(width) < size[:, None]] = own
    return out


@dataclass
class Block:
    """Rows in order of their ids, with a list of them for each dimension, sorted by component."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T
        self.components = np.take_along_axis(self.vectors.T, self.lists, axis=1)

    def best(self, anchor: int, label: int, vector: np.ndarray, windows: list[tuple[int, int]], same: bool, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window of scores, the rows of the anchor's label (or of any other) with the ``k``
        highest scores in it; ties go to the smaller id."""
        up, down = np.flatnonzero(vector > 0), np.flatnonzero(vector < 0)
        n = len(self.ids)
        wanted = ((self.labels == label) == same) & (self.ids != anchor)
        met = np.zeros(n, dtype=bool) if len(up) + len(down) else ~np.zeros(n, dtype=bool)
        scores = np.where(met & wanted, 0, _LEAST)
        lacks = [low for low, _ in windows]
        reached, depth = 0, FIRST_DEPTH
        while reached < n and not met.all():
            depth = min(depth, n)
            new = np.zeros(n, dtype=bool)
            # large components come first where the anchor's is positive, else small ones
            new[self.lists[up, n - depth : n - reached]] = True
            new[self.lists[down, reached:depth]] = True
            new &= ~met
            met |= new
            at = np.flatnonzero(new & wanted)
            scores[at] = self.vectors[at] @ vector
            reached, depth = depth, depth * 2
            if reached == n:
                break
            bound = vector[up] @ self.components[up, n - 1 - reached] + vector[down] @ self.components[down, reached]
            if bound >= min(high for _, high in windows):
                continue
            for i, (low, high) in enumerate(windows):
                inside = scores[(scores >= low) & (scores <= high) & (scores > _LEAST)]
                lacks[i] = int(np.partition(inside, -k)[-k]) if len(inside) >= k else low
            if bound < min(lacks):
                break
        for i, (low, high) in enumerate(windows):
            inside = np.flatnonzero((scores >= max(lacks[i], _LEAST + 1)) & (scores <= high))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]  # rows are in order of id
            yield i, self.ids[inside], scores[inside]


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each window of each anchor, the ``k`` best-scored rows in it, with ``rank`` from 1.

    ``rows`` has ``vec_id, label, vector``, each id once, and ``anchors`` also ``windows``, an array
    of ``(window_id, low, high)``.  Anchors meet every block of rows in blocks of their own.
    """
    def blocks(df: DataFrame) -> int:
        return max(1, -(-df.count() // BLOCK_ROWS))

    row_blocks, anchor_blocks = blocks(rows), blocks(anchors)

    def side(df: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        # toDF gives both sides columns of their own
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))) \
            .toDF(*df.columns, own, other).groupBy("_rows", "_anchors")

    def search(some: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if some.num_rows and asking.num_rows:
            some = some.sort_by("vec_id")
            own, vectors = _matrices(some["vector"], asking["vector"])
            block = Block(some["vec_id"].to_numpy(), some["label"].to_numpy(), own)
            for anchor, label, vector, windows in zip(asking["vec_id"].to_pylist(), asking["label"].to_pylist(), vectors,
                                                      asking["windows"].to_pylist(), strict=True):
                spans = [(w["low"], w["high"]) for w in windows]
                for i, ids, scores in block.best(anchor, label, vector, spans, same_label, k):
                    found += [(anchor, windows[i]["window_id"], *hit) for hit in zip(ids.tolist(), scores.tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table(dict(zip(("anchor_id", "window_id", "vec_id", "score"), (pa.array(list(c), pa.int64()) for c in columns), strict=True)))

    found = side(rows, "_rows", row_blocks, "_anchors", anchor_blocks).cogroup(
        side(anchors, "_anchors", anchor_blocks, "_rows", row_blocks)).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled_vectors(rows: DataFrame, key: str, vector: str, label: Column) -> DataFrame:
    """``vec_id, label, vector`` with integer components, each key once.

    Rows without a key, label or vector, or with a component that is NULL or not finite, are left
    out.  Of rows that repeat a key, the one with the least label and then the least vector counts.
    """
    x = F.col(vector)
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(F.lit(SCALE) * c.cast("double")))
    return rows.select(F.col(key).cast("long").alias("vec_id"), label.cast("long").alias("label"), F.when(usable, scaled).alias("vector")) \
        .dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to NEGATIVES hard negatives for each anchor and each of its POSITIVES best positives.

    ``rows`` has ``vec_id, label, vector`` as ``scaled_vectors`` gives them.  Positives are the
    best-scored other rows of an anchor's label.  An anchor without positives, and a positive
    without negatives in its window, have no rows.  Scores fit a long if components stay under a
    million; vectors of other lengths count as filled up with zeros.
    """
    rows = materialize(rows)
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("window_id"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high")))
    positives = materialize(best_in_windows(rows, anchors.withColumn("windows", everything), True, POSITIVES)
                            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # a positive that scores below 0 has no window
    windows = positives.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("window_id"), F.expr(f"-((-{FROM_PERCENT} * positive_score) div 100)").alias("low"),
        F.expr(f"({TO_PERCENT} * positive_score) div 100").alias("high"))).alias("windows"))
    asking = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = best_in_windows(rows, asking, False, NEGATIVES).withColumnsRenamed(
        {"window_id": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
    return found.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth of the ``embeddings``, a seventh of which is given the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", label)
    return hard_negatives(rows, F.col("vec_id") % 50 == 0)
