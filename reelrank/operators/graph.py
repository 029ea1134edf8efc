"""Collaboration graph algorithms over crew rows, without listing person pairs.

Two people are linked when they share a crew row.  Listing every pair of a row's people would
square the size of large rows and of the busiest people's neighbourhoods, so every algorithm here
works on the bipartite membership table ``(row_id, person_id)`` instead: a message from a person
to all co-members is an aggregate per row joined back to the row's members.  Iteration state is
written with a reliable checkpoint so lineage stays short and lost executors recompute little.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root

#: Memberships in one block of rows, some 20 MB of numbers.
MEMBERSHIPS_PER_BLOCK = 1 << 20
#: PageRank steps from one exchange of whole scores to the next.
STEPS_PER_WHOLE = 16


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def memberships(edges: DataFrame, row_col: str = "title_id",
                person_col: str = "person_id") -> DataFrame:
    """Distinct ``row_id, person_id`` pairs."""
    return edges.select(F.col(row_col).alias("row_id"), F.col(person_col).alias("person_id")) \
        .where(F.col("person_id").isNotNull()).distinct()


def least_reachable(links: DataFrame) -> DataFrame:
    """``node, root``: the least id reachable from each id that the links ``a, b`` name, by
    alternating stars.

    Each round hangs a node's larger neighbours, then all its smaller ones, on its least
    neighbour; the rounds grow with the logarithm of the number of links.  Few links are kept in one
    partition, so that their rounds need no shuffle.
    """
    from reelrank.operators.ranking import BROADCAST_ROW_LIMIT

    edges = _checkpoint(links.select("a", "b"))
    few = edges.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    def with_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
        return pairs.join(F.broadcast(least) if few else least, "u")

    def both_ways(pairs: DataFrame, first: tuple[str, str], second: tuple[str, str], names: tuple[str, str]) -> DataFrame:
        rows = [F.struct(*[F.col(c).alias(n) for c, n in zip(pair, names, strict=True)]) for pair in (first, second)]
        return pairs.select(F.inline(F.array(*rows)))

    state = None
    while True:
        both = both_ways(edges.coalesce(1) if few else edges, ("a", "b"), ("b", "a"), ("u", "v"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = with_least(both.where("v > u"), least).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = _checkpoint(both_ways(with_least(large, least), ("v", "m"), ("u", "m"), ("a", "b")).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now


def connected_components(members: DataFrame) -> DataFrame:
    """``person_id, component_id``: the least person id reachable from each person.

    People are numbered, and each row links its members to the one with the least number, so the
    rounds that follow these links move pairs of numbers only.
    """
    from pyspark.sql import Window

    members = _checkpoint(members)
    people = _checkpoint(members.select("person_id").distinct().withColumn("node", F.monotonically_increasing_id()))
    links = members.join(people, "person_id").select(
        F.col("node").alias("a"), F.min("node").over(Window.partitionBy("row_id")).alias("b")).where("a != b").distinct()
    grouped = _checkpoint(people.join(least_reachable(links), "node", "left")
                          .select("person_id", F.coalesce("root", "node").alias("root")))
    least = grouped.groupBy("root").agg(F.min("person_id").alias("component_id"))
    return grouped.join(least, "root").select("person_id", "component_id")


def hops_from(members: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """``person_id, hops``: fewest shared-row steps from ``source`` to each reachable person."""
    members = _checkpoint(members)
    spark = members.sparkSession
    frontier = _checkpoint(members.where(F.col("person_id") == F.lit(source))
                           .select("person_id").distinct())
    visited = frontier.withColumn("hops", F.lit(0))
    hops = 0
    while frontier.limit(1).count() > 0 and (max_hops is None or hops < max_hops):
        hops += 1
        rows = members.join(frontier, "person_id", "left_semi").select("row_id").distinct()
        reached = members.join(rows, "row_id", "left_semi").select("person_id").distinct()
        frontier = _checkpoint(reached.join(visited, "person_id", "left_anti"))
        visited = _checkpoint(visited.unionByName(frontier.withColumn("hops", F.lit(hops))))
    if visited.limit(1).count() == 0:
        return spark.createDataFrame([], "person_id string, hops int")
    return visited.select("person_id", F.col("hops").cast("int"))


def _dealt_rows(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """``target, source, data``: this partition's rows as places of their people, for itself (``source`` null),
    and for each block of people the ids and edge weights of those who occur here."""
    block = TaskContext.get().partitionId()
    lists = [b.column(0) for b in batches if b.num_rows]
    if not lists:
        return
    lists = pa.concat_arrays(lists)
    coded = lists.flatten().dictionary_encode()
    sizes = np.diff(lists.offsets.to_numpy())
    ids = np.array(coded.dictionary.to_pylist(), object)
    home = np.array([crc32(i.encode()) % blocks for i in ids])
    order = np.argsort(home, kind="stable")
    ends = np.searchsorted(home[order], np.arange(blocks + 1))
    person = np.argsort(order).astype(np.int32)[coded.indices.to_numpy()]
    weight = np.bincount(person, np.repeat(sizes - 1, sizes))
    out = [(block, None, pickle.dumps((person, sizes, ends)))]
    for target in np.unique(home).tolist():
        here = slice(ends[target], ends[target + 1])
        out.append((target, block, pickle.dumps((ids[order[here]].tolist(), weight[here]))))
    yield pa.RecordBatch.from_pylist([dict(zip(("target", "source", "data"), o, strict=True)) for o in out], pa.schema(
        {"target": pa.int32(), "source": pa.int32(), "data": pa.binary()}))


def _people_block(parts: Iterable[tuple[int, bytes]]) -> tuple[list[str], np.ndarray, dict[int, np.ndarray]]:
    """A block's people, their edge weights, and for each block of rows the places here of those it shares."""
    place: dict[str, int] = {}
    shared, weights = {}, []
    for source, data in parts:
        ids, weight = pickle.loads(data)
        shared[source] = np.array([place.setdefault(i, len(place)) for i in ids], np.int32)
        weights.append(weight)
    return list(place), np.bincount(np.concatenate(list(shared.values())), np.concatenate(weights)), shared


def _sums_of_others(items: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
    """Over a block's rows, the sum of what each person's co-members sent, for the blocks of these people."""
    for block, (person, sizes, ends) in islice(items, 1):
        values = {source: value for _, (source, value) in items}
        x = np.concatenate([values[source] for source in sorted(values)])
        row, mine = np.repeat(np.arange(len(sizes)), sizes), x.astype(float)[person]
        sums = np.bincount(person, np.bincount(row, mine)[row] - mine).astype(x.dtype)
        for source in values:
            yield source, (block, sums[ends[source]:ends[source + 1]])


def weighted_pagerank(members: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                      steps_per_checkpoint: int = 4) -> DataFrame:
    """PageRank on the co-membership graph, with edge weight = rows two people share.

    With x(u) = r(u) / W(u), where W(u) = sum over u's rows of (row size - 1) is u's total edge
    weight, the update r'(v) = (1-d)/n + d * sum_u r(u) w(u,v) / W(u) equals
    (1-d)/n + d * sum over v's rows of (S(row) - x(v)), where S(row) = sum of x over the row's
    members.  Rows with a single member carry no edge and people without edges are left out.

    Rows and people are dealt once into blocks that stay in their partitions.  In a step each block
    of people sends each block of rows the values of the people they share, in an order agreed
    before, and gets their sums back: no ids or memberships move again.

    The graph is undirected, so the update's eigenvalues are real and at most ``damping``; steps
    are therefore combined with the one before by Chebyshev weights, which needs about a third of
    the plain steps.  As the update is linear, most steps send only the last change, in 4-byte
    floats; every ``STEPS_PER_WHOLE`` steps the whole scores are sent, which removes the rounding
    so far.  Scores start at each person's share of all edge weight.  The loop ends when no score
    changes by more than ``tolerance`` times itself.
    """
    spark = members.sparkSession
    rows = _checkpoint(members.groupBy("row_id").agg(F.collect_list("person_id").alias("people"))
                       .where(F.size("people") > 1).select("people"))
    count = rows.agg(F.sum(F.size("people"))).first()[0]
    if not count:
        return spark.createDataFrame([], "person_id string, rank_score double")
    blocks = -(-count // MEMBERSHIPS_PER_BLOCK)
    parts = _checkpoint(rows.repartition(blocks).mapInArrow(
        lambda batches: _dealt_rows(batches, blocks), "target int, source int, data binary"))
    row_blocks = parts.where("source is null").rdd.map(lambda p: (p.target, pickle.loads(p.data))) \
        .partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    people = parts.where("source is not null").rdd.map(lambda p: (p.target, (p.source, p.data))) \
        .groupByKey(blocks).mapValues(_people_block).persist(StorageLevel.MEMORY_AND_DISK)
    n, total = people.map(lambda p: (len(p[1][0]), p[1][1].sum())).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))

    def send(items: Iterator[tuple[int, tuple]], whole: bool) -> Iterator[tuple[int, tuple]]:
        for block, (_, weight, shared) in islice(items, 1):
            _, (score, change, _) = next(items)
            x = score / weight if whole else change
            for target, places in shared.items():
                yield target, (block, x[places])

    def move(items: Iterator[tuple[int, tuple]], whole: bool, omega: float) -> Iterator[tuple[int, tuple]]:
        for block, (_, weight, shared) in islice(items, 1):
            _, (score, change, gap) = next(items)
            gap = (1 - damping) / n - score if whole else gap - change * weight
            for _, (source, sums) in items:
                gap[shared[source]] += damping * sums
            change = (omega * gap / weight + (omega - 1) * change).astype(np.float32)
            yield block, (score + change * weight, change, gap.astype(np.float32))

    # Each partition of a union holds one block: first its fixed part, then its scores, then what was sent to it.
    state = people.mapValues(lambda p: (p[1] / total, np.zeros(len(p[1]), np.float32), np.zeros(len(p[1]))))
    omega, step, moving = 1.0, 0, True
    while moving:
        held = [state]
        for _ in range(steps_per_checkpoint):
            whole = step % STEPS_PER_WHOLE == 0
            now = people.union(state)
            sent = now.mapPartitions(partial(send, whole=whole)).partitionBy(blocks)
            sums = row_blocks.union(sent).mapPartitions(_sums_of_others).partitionBy(blocks)
            state = now.union(sums).mapPartitions(partial(move, whole=whole, omega=omega), True).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(state)
            omega = 1 / (1 - damping ** 2 / 2) if omega == 1.0 else 1 / (1 - omega * damping ** 2 / 4)
            step += 1
        state.checkpoint()
        moving = people.join(state).map(lambda b: bool((abs(b[1][1][1] * b[1][0][1]) > tolerance * b[1][1][0]).any())).reduce(max)
        for old in held[:-1]:
            old.unpersist()
    scores = people.join(state).flatMap(lambda b: zip(b[1][0][0], b[1][1][0].tolist(), strict=True))
    ranks = _checkpoint(spark.createDataFrame(scores, "person_id string, rank_score double", verifySchema=False))
    for old in (row_blocks, people, state):
        old.unpersist()
    return ranks


def core_numbers(members: DataFrame) -> DataFrame:
    """``person_id, collaborators, core``: how many others share a row with each person, and the
    greatest k for which the person is in a set of people who are each joined to k others of it.

    A person's core starts as the number of its neighbours and is lowered to the greatest h for which
    h neighbours have at least h, until nothing changes.  Neighbours count by their value, so a person
    with very many of them is still a few rows after the first, partial count.  A core can only change
    when a neighbour's has just fallen below it, so later rounds read the neighbours of those people only.
    """
    from pyspark.sql import Window

    from reelrank.operators.joins import broadcast_if_small

    members = _checkpoint(members)
    edges = _checkpoint(members.join(members.toDF("row_id", "other"), "row_id").where("person_id <> other")
                        .select("person_id", "other").distinct())
    degrees = _checkpoint(edges.groupBy("person_id").agg(F.count("*").alias("collaborators")))
    cores = degrees.select("person_id", F.col("collaborators").alias("core"))
    highest_first = Window.partitionBy("person_id").orderBy(F.desc("value"))
    unsettled = edges
    while True:
        # joined once only, then stacked: joined with itself, Spark's size estimate would square in every round
        counts = unsettled.join(cores.toDF("other", "value"), "other").groupBy("person_id", "value").agg(F.count("*").alias("n"))
        new = counts.withColumn("_reached", F.sum("n").over(highest_first)).groupBy("person_id") \
            .agg(F.max(F.least("value", "_reached")).alias("new"))
        both = new.withColumn("core", F.lit(None).cast("long")).unionByName(cores.withColumn("new", F.lit(None).cast("long")))
        lowered = _checkpoint(both.groupBy("person_id").agg(F.max("new").alias("new"), F.max("core").alias("core"))
                              .where("new < core").select("person_id", "new"))
        if lowered.limit(1).count() == 0:
            break
        cores = _checkpoint(cores.union(lowered).groupBy("person_id").agg(F.min("core").alias("core")))
        below = edges.join(broadcast_if_small(lowered.toDF("other", "new")), "other").groupBy("person_id").agg(F.min("new").alias("least"))
        touched = _checkpoint(below.join(cores, "person_id").where("least < core").select("person_id"))
        unsettled = edges.join(broadcast_if_small(touched), "person_id", "left_semi")
    return members.select("person_id").distinct().join(degrees, "person_id", "left").join(cores, "person_id", "left").select(
        "person_id", F.coalesce("collaborators", F.lit(0)).alias("collaborators"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))
