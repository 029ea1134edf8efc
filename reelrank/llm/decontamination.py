"""Benchmark passages in documents, found by winnowed fingerprints.

Of every window of 13 words the least 5-word hash is its fingerprint.  Texts that share 13 words
share that fingerprint, so looking up only the fingerprints (about a fifth of all positions) finds
every shared window.  Hits are then extended: the 13-word windows around a shared fingerprint are
hashed and joined with the benchmark's windows.  Benchmark items under 13 words are one window
each, looked up at their own length.

The documents' fingerprints are first tested against a bitmap of the benchmark's, whose size is
fixed whatever the benchmark holds; what passes by chance finds no partner in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import ALNUM, ngrams, word_blocks
from reelrank.operators.joins import materialize

WINDOW = 13
GRAM = 5
BITMAP_BITS = 24


def _fingerprints(grams: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions that hold the least hash of some whole window."""
    width = WINDOW - GRAM + 1
    n = len(grams) - width + 1
    chosen = np.zeros(len(grams), dtype=bool)
    if n > 0:
        least = grams[:n].copy()
        for i in range(1, width):
            np.minimum(least, grams[i : i + n], out=least)
        whole = left[:n] >= WINDOW
        for i in range(width):
            chosen[i : i + n] |= whole & (grams[i : i + n] == least)
    return np.flatnonzero(chosen)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, length, hash, is_window``: the windows of every item and, as rows with
    ``is_window`` false, the fingerprints that lead to them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), ALNUM):
                left, sizes = block.left(), np.diff(block.bounds)
                row = np.repeat(np.arange(block.rows), sizes)
                found = []
                for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)):
                    at = np.flatnonzero((left >= length) & ((sizes[row] == length) | (length == WINDOW)))
                    found.append((row[at], length, ngrams(block.words, int(length))[at], True))
                grams = ngrams(block.words, GRAM)
                at = _fingerprints(grams, left)
                found.append((row[at], GRAM, grams[at], False))
                for r, length, hashes, is_window in found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(r + block.first)), pa.array(np.full(len(r), length, np.int32)),
                         pa.array(hashes.view(np.int64)), pa.array(np.full(len(r), is_window))],
                        names=["item_id", "length", "hash", "is_window"])

    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(rows, f"item_id {item_type}, length int, hash long, is_window boolean").distinct()


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit for each hash prefix that occurs; at most 2**BITMAP_BITS bits reach the driver."""
    slot = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    words = windows.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits"))
    table = words.toArrow()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint64)


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def contamination(docs: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key, n_words, n_hit, item_ids, contaminated``.

    ``n_hit`` counts the words inside any benchmark window, ``item_ids`` are the items met there,
    and a document is contaminated if a twentieth of its words or more are hit.  NULL and empty
    texts have no words and are clean; an empty benchmark hits nothing; repeated rows are judged
    one by one; other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark))
    lengths = sorted(r[0] for r in windows.where("is_window").select("length").distinct().collect())
    bitmap = _bitmap(windows)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), ALNUM):
                left = block.left()
                at, size, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
                for length in lengths:
                    if length < WINDOW:
                        starts = np.flatnonzero(left >= length)
                        found = ngrams(block.words, length)[starts]
                    else:
                        grams = ngrams(block.words, GRAM)
                        hit = _fingerprints(grams, left)
                        hit = hit[_known(bitmap, grams[hit])]
                        starts = np.unique((hit[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
                        starts = starts[starts >= 0]
                        starts = starts[left[starts] >= WINDOW]
                        around = block.words[starts[:, None] + np.arange(WINDOW)]
                        found = ngrams(around.ravel(), WINDOW)[::WINDOW] if len(starts) else hashes[0]
                    known = _known(bitmap, found)
                    at.append(starts[known])
                    size.append(np.full(known.sum(), length, np.int32))
                    hashes.append(found[known])
                at, size, hashes = np.concatenate(at), np.concatenate(size), np.concatenate(hashes)
                order = np.argsort(at, kind="stable")
                at, size, hashes = at[order], size[order], hashes[order]
                lists = np.searchsorted(at, block.bounds).astype(np.int32)
                starts = at - np.repeat(block.bounds[:-1], np.diff(lists))
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts.astype(np.int32)), pa.array(size), pa.array(hashes.view(np.int64))],
                    names=["start", "length", "hash"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.bounds)),
                     pa.ListArray.from_arrays(pa.array(lists), spans)], names=["key", "n_words", "spans"])

    keyed = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    profiles = materialize(keyed.mapInArrow(
        profile, f"key {key_type}, n_words long, spans array<struct<start:int,length:int,hash:long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    hits = profiles.where(F.size("spans") > 0).select("row", F.inline("spans")) \
        .join(windows.where("is_window"), ["length", "hash"]) \
        .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("at"),
                            F.collect_set("item_id").alias("item_ids"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")), lambda s, x: F.struct(
        (s["n"] + F.greatest(x["start"] + x["length"] - F.greatest(x["start"], s["reached"]), F.lit(0))).alias("n"),
        F.greatest(s["reached"], x["start"] + x["length"]).alias("reached")))["n"]
    hits = hits.select("row", covered.cast("long").alias("n_hit"), "item_ids")
    judged = profiles.join(hits, "row", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
    return judged.select(
        F.col("key").alias(key), "n_words", "n_hit", F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share of benchmark words, with a digest of the items it holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "doc_id")
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text isn't contaminated."""
    texts = docs.where(F.col("text").isNotNull()).select(F.md5(F.col("text").cast("binary")).alias("_text"), "text")
    bad = contamination(texts, benchmark, "_text").where("contaminated").select(F.col("_text").alias("_bad")).distinct()
    return docs.join(bad, F.md5(docs["text"].cast("binary")) == bad["_bad"], "left_anti")
