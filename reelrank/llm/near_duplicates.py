"""Groups of near-duplicate documents by chosen-path trees over word shingles.

Documents with equal shingle sets form one class, and only classes are compared.  In each of
several independent trees a class goes down a path chosen by its minwise shingles: classes with
Jaccard similarity s take the same turn with probability s.  A node that is small is compared
exhaustively; a large one is branched further.  Two classes of similarity s that part after d
turns are missed by all trees with probability ``(1 - s**d) ** TREES``.

A large node is also compared with its centre, the class that agrees best with the node's median
minwise shingles.  In a big group of edited copies that is the text they were copied from, so the
group is linked without listing its pairs.  Copies may also be alike to each other but not to the
centre, so in nodes that are large to the end, the classes outside the node's main group are then
compared with the whole node, in blocks that are spread over tasks.

The trees only propose pairs; a link is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import SPACED, Block, mix, ngrams, word_blocks
from reelrank.operators.graph import least_reachable
from reelrank.operators.joins import materialize

TREES = 12
DEPTH = 4
SMALL_NODE = 24
#: Minwise shingles of a class, of which two classes must share so many to be compared in full.
#: At similarity 0.8 fewer agree about once in 50,000 pairs.
COORDINATES = TREES * DEPTH
AGREEING = 27
#: Most classes, and about the most bytes of text, on either side of a block of comparisons.
BLOCK_CLASSES = 256
BLOCK_BYTES = 1 << 20

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(block: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct k-word shingles of each text, and where each text's begin.  A shorter text
    with words is one shingle."""
    grams = block.ngrams(k)
    sets = []
    for lo, hi in zip(block.bounds[:-1], block.bounds[1:], strict=True):
        if hi - lo >= k:
            own = np.sort(grams[lo : hi - k + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(ngrams(block.words[lo:hi], int(hi - lo))[:1])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _profiles(docs: DataFrame, key: str, k: int) -> DataFrame:
    """``key, text_id, n_shingles, n_bytes, set_id, signature`` for each row; no set without words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(2), SPACED):
                members, bounds = _shingles(block, k)
                sizes = np.diff(bounds)
                full = sizes > 0
                starts = bounds[:-1][full]
                set_id = np.zeros(block.rows, np.uint64)
                signature = np.zeros((block.rows, COORDINATES), np.int32)
                if len(starts):
                    set_id[full] = mix(np.add.reduceat(mix(members), starts) + sizes[full].astype(np.uint64))
                    for i, seed in enumerate(_SEEDS):
                        least = np.minimum.reduceat(members * seed, starts)
                        signature[full, i] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), batch.column(1).slice(block.first, block.rows),
                     pa.array(sizes.astype(np.int64)), pa.array(np.diff(block.cuts).astype(np.int64)), pa.array(set_id.view(np.int64), mask=~full),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(block.rows + 1, dtype=np.int32) * COORDINATES), pa.array(signature.ravel()))],
                    names=["key", "text_id", "n_shingles", "n_bytes", "set_id", "signature"])

    text = F.col("text").cast("string")
    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), text.alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(rows, f"key {key_type}, text_id long, n_shingles long, n_bytes long, set_id long, "
                            "signature array<int>")


def _agreement(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _small_node_pairs(leaves: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a small node's classes whose signatures agree."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            bounds = lists.offsets.to_numpy()
            inner = lists.values
            ids = inner.field(0).to_numpy()
            signatures = inner.field(1).values.to_numpy().reshape(-1, COORDINATES)
            found = []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                own = signatures[lo:hi]
                a, b = np.nonzero(np.triu((own[:, None] == own[None]).sum(axis=2) >= AGREEING, 1))
                found.append(np.stack([ids[lo + a], ids[lo + b]]))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    nodes = leaves.groupBy("node").agg(F.collect_list(F.struct("set_id", "signature")).alias("classes"))
    return nodes.select("classes").mapInArrow(rows, "a long, b long")


def _centre_pairs(large: DataFrame) -> DataFrame:
    """Each class of a large node with the node's centre, where their signatures agree."""
    medians = large.groupBy("node").agg(F.array(*[
        F.percentile_approx(F.col("signature")[i], 0.5, 100) for i in range(COORDINATES)]).alias("median"))
    centres = large.join(medians, "node").groupBy("node").agg(F.max(F.struct(
        _agreement(F.col("signature"), F.col("median")), "set_id", "signature")).alias("centre"))
    pairs = large.join(centres, "node").where(F.col("set_id") != F.col("centre.set_id")) \
        .where(_agreement(F.col("signature"), F.col("centre.signature")) >= AGREEING)
    return pairs.select(F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b"))


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs of classes that some tree brings together and whose signatures agree, and the
    classes (``set_id, tree, node, signature``) of nodes that are still large at the last level."""
    found = []
    # a byte of each shingle tells well enough whether two agree, and moves a quarter
    short = classes.select("set_id", F.transform("signature", lambda x: F.shiftright(x, 24).cast("byte")).alias("signature"))
    nodes = classes.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.slice("signature", tree * DEPTH + 1, DEPTH))).alias("tree", "path"))
    for depth in range(1, DEPTH + 1):
        nodes = nodes.select("set_id", "tree", "path", F.xxhash64("tree", F.slice("path", 1, depth)).alias("node"))
        sizes = nodes.groupBy("node").count().where("count > 1")
        nodes = materialize(nodes.join(sizes, "node"))
        compared = nodes.select("set_id", "node", "count").join(short, "set_id")
        found.append(materialize(_small_node_pairs(compared.where(F.col("count") <= SMALL_NODE)).distinct()))
        nodes = nodes.where(F.col("count") > SMALL_NODE)
        if nodes.limit(1).count() == 0:
            break
        found.append(materialize(_centre_pairs(materialize(compared.where(F.col("count") > SMALL_NODE))).distinct()))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    # the last comparison tells by whole paths which classes have met before, so it needs more of each shingle
    half = classes.select("set_id", F.transform("signature", lambda x: F.shiftright(x, 16).cast("short")).alias("signature"))
    return pairs.distinct(), nodes.select("set_id", "tree", "node").join(half, "set_id")


def _shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    sets = []
    for block in word_blocks(texts, SPACED):
        members, bounds = _shingles(block, k)
        sets += [members[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the similarity asked for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for at in range(0, batch.num_rows, 64):
                sets = [_shingle_sets(batch.column(column).slice(at, 64), k) for column in (2, 3)]
                keep[at : at + 64] = [_alike(x, y, percent) for x, y in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(rows, "a long, b long")


def _agreeing(outer: pa.Table, inner: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``outer`` the rows of ``inner`` in other groups whose signatures agree, best
    first.  Classes that also share a node of an earlier tree are left to that one."""
    if not outer.num_rows or not inner.num_rows:
        return
    (a_root, a_signature), (b_root, b_signature) = [
        (t["root"].to_numpy(), t["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)) for t in (outer, inner)]
    tree = outer["tree"][0].as_py()
    for i in range(len(a_root)):
        same = b_signature == a_signature[i]
        agreeing = same.sum(axis=1)
        met = same[:, : tree * DEPTH].reshape(len(same), tree, DEPTH).all(axis=2).any(axis=1)
        near = np.flatnonzero((agreeing >= AGREEING) & (b_root != a_root[i]) & ~met)
        yield i, near[np.argsort(-agreeing[near], kind="stable")]


def _in_blocks(crowded: DataFrame, columns: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """``compare`` the classes outside the largest group of each node with all of its classes.

    Two classes of different groups are not both in the largest one, so that is enough.  Both sides
    come in blocks of bounded size, spread over tasks."""
    groups = crowded.groupBy("node", "root").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"))
    main = F.max(F.struct("n", "root", "bytes"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_CLASSES, size / BLOCK_BYTES, F.lit(1))).cast("int")

    nodes = groups.groupBy("node").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).where("n > main.n") \
        .select("node", F.col("main.root").alias("main"), blocks(F.col("n"), F.col("bytes")).alias("parts"),
                blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("outer_parts"))
    full = crowded.join(nodes, "node")

    def side(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        # toDF gives both sides columns of their own; their keys must also have equal types to meet in one task
        return rows.select("node", F.pmod(F.xxhash64("set_id"), own_parts).cast("int"), *columns,
                           F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1))) \
            .toDF("node", own, *columns, other).groupBy("node", "outer", "inner")

    outside = side(full.where("root != main"), "outer", "outer_parts", "inner", "parts")
    return outside.cogroup(side(full, "inner", "parts", "outer", "outer_parts")).applyInArrow(compare, result)


def _links_across(crowded: DataFrame, texts: Callable[[DataFrame], DataFrame], k: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the groups inside each large node.

    ``crowded`` has ``set_id, tree, node, signature, n_bytes`` and ``root``, the group a class is in
    so far.  Signatures are compared first, so only the ``texts`` of classes that agree with one of
    another group are moved.  A class is linked once to each group of a block.
    """
    def likely(outer: pa.Table, inner: pa.Table) -> pa.Table:
        a, b = np.zeros(outer.num_rows, dtype=bool), np.zeros(inner.num_rows, dtype=bool)
        for i, near in _agreeing(outer, inner):
            a[i] = len(near) > 0
            b[near] = True
        found = pa.concat_tables([outer.select(["node", "set_id"]).filter(pa.array(a)), inner.select(["node", "set_id"]).filter(pa.array(b))])
        return found.group_by(["node", "set_id"]).aggregate([])

    def compare(outer: pa.Table, inner: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if outer.num_rows and inner.num_rows:
            a, b, b_root = outer["set_id"].to_numpy(), inner["set_id"].to_numpy(), inner["root"].to_numpy()
            a_sets, b_sets = _shingle_sets(outer["text"], k), _shingle_sets(inner["text"], k)
            for i, near in _agreeing(outer, inner):
                linked: set[int] = set()
                for j in near:
                    if b_root[j] not in linked and _alike(a_sets[i], b_sets[j], percent):
                        linked.add(b_root[j])
                        found.append((a[i], b[j]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    columns = ["set_id", "tree", "root", "signature"]
    crowded = materialize(crowded)
    chosen = _in_blocks(crowded.withColumn("n_bytes", F.lit(0)), columns, likely, "node long, set_id long").distinct()
    chosen = materialize(crowded.join(chosen, ["node", "set_id"]))
    if chosen.limit(1).count() == 0:
        return chosen.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    with_texts = chosen.join(texts(chosen.select("set_id")).toDF("set_id", "text"), "set_id")
    return _in_blocks(with_texts, [*columns, "text"], compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``set_id, root``: the least id reachable from each linked id."""
    return least_reachable(links).withColumnRenamed("node", "set_id")


def near_duplicates(docs: DataFrame, key: str, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key, text_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``words``-word shingles overlap by ``percent`` of
    their union or more; ``component_id`` is the least key reachable and only its row is kept.
    A text of fewer words is one shingle; NULL, empty and blank texts have none and are linked
    with nothing.  Repeated rows get equal answers; other columns are ignored.
    """
    profiles = materialize(_profiles(docs, key, words))
    classes = materialize(profiles.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("least_key"), F.min(F.struct("key", "text_id")).alias("sample"), F.first("signature").alias("signature"),
        F.max("n_bytes").alias("n_bytes")))

    def texts(named: DataFrame) -> DataFrame:
        samples = classes.join(named.distinct(), "set_id").select("set_id", "sample.*")
        return docs.select(F.col(key).alias("_key"), F.xxhash64(F.col("text").cast("string")).alias("_text_id"), F.col("text").cast("string").alias("_text")) \
            .join(samples, F.col("_key").eqNullSafe(F.col("key")) & (F.col("_text_id") == F.col("text_id"))) \
            .select("set_id", "_text").dropDuplicates(["set_id"])

    pairs, crowded = candidate_pairs(classes)
    pairs = materialize(pairs)
    roots = components(_confirmed(pairs, texts(pairs.select(F.explode(F.array("a", "b")).alias("set_id"))), words, percent))
    if crowded.limit(1).count():
        grouped = crowded.join(roots, "set_id", "left").join(classes.select("set_id", "n_bytes"), "set_id") \
            .withColumn("root", F.coalesce("root", "set_id"))
        links = materialize(_links_across(grouped, texts, words, percent))
        if links.limit(1).count():
            roots = components(roots.toDF("a", "b").union(links))
    grouped = classes.select("set_id", "least_key").join(roots, "set_id", "left") \
        .select("set_id", "least_key", F.coalesce("root", "set_id").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least_key").alias("component_id"))
    answers = grouped.join(least, "root").select("set_id", "component_id")
    return profiles.join(answers, "set_id", "left").select(
        F.col("key").alias(key), "text_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")) \
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by 4-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, "doc_id", words=4).select("doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns kept, with one document of each group.

    NULL and empty texts stay, and of rows that repeat a key and its text one does.
    """
    judged = materialize(near_duplicates(docs, key).select(F.col(key).alias("_id"), F.col("text_id").alias("_text_id"), "n_shingles", "kept"))

    def same(named: DataFrame) -> Column:
        return docs[key].eqNullSafe(named["_id"]) & (F.xxhash64(docs["text"].cast("string")) == named["_text_id"])

    dropped = judged.where("not kept").select("_id", "_text_id").distinct()
    kept = docs.join(dropped, same(dropped), "left_anti")
    repeated = materialize(judged.where("kept and n_shingles > 0").groupBy("_id", "_text_id").count().where("count > 1"))
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([key, "text"])
    return kept.join(repeated, same(repeated), "left_anti").union(once)
