"""What each of several text filters removes, whatever order they are applied in.

Five filters judge every text: A too few words, B too few different ones, C too many capitals,
D markup symbols, E a text that an earlier document has.  The first four come from one pass of a
finite-state transducer over the UTF-8 bytes.  The filters never look at each other's work, so how
many texts fail each set of filters says what any order of them would remove at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import BLOCK_BYTES, mix, span_hashes

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

#: Classes of bytes, and the transducer's states.
SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
OUTSIDE, INSIDE = range(2)
#: What it puts out on reading a byte.
CODE_POINT, A_CAPITAL, A_SYMBOL, WORD_BEGINS, WORD_ENDED = 1, 2, 4, 8, 16

_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[list(b" \t\n\x0b\x0c\r")] = SPACE
_CLASS[65:91] = CAPITAL
_CLASS[list(SYMBOLS)] = SYMBOL
_CLASS[0x80:0xC0] = CONTINUATION
#: The state after a byte follows from its class alone, so all bytes can take their step together.
_NEXT = np.array([OUTSIDE, INSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
_OUTPUT = np.array([
    [CODE_POINT, CODE_POINT | A_CAPITAL | WORD_BEGINS, CODE_POINT | A_SYMBOL | WORD_BEGINS, WORD_BEGINS, CODE_POINT | WORD_BEGINS],
    [CODE_POINT | WORD_ENDED, CODE_POINT | A_CAPITAL, CODE_POINT | A_SYMBOL, 0, CODE_POINT]], np.uint8)


def _same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans of ``size`` bytes from ``a`` and from ``b`` are equal."""
    if not len(a):
        return np.zeros(0, dtype=bool)
    first = np.cumsum(size) - size
    within = np.arange(int(size.sum())) - np.repeat(first, size)
    return np.logical_and.reduceat(text[np.repeat(a, size) + within] == text[np.repeat(b, size) + within], first)


def distinct_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different words each of ``rows`` texts has, given the spans of all words.

    Words go into an open hash table, all that still look for a place at once.  A word whose slot
    is taken is only counted as seen after its bytes were compared with those of the word there.
    """
    sizes = ends - starts
    hashes = mix(span_hashes(text, starts, ends) + row.astype(np.uint64))
    mask = (1 << max(4, (2 * len(starts)).bit_length())) - 1
    table = np.full(mask + 1, -1, np.int64)
    slots = (hashes & np.uint64(mask)).astype(np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        there = table[at]
        seen = there == waiting
        maybe = np.flatnonzero(~seen & (hashes[there] == hashes[waiting]) & (row[there] == row[waiting]) & (sizes[there] == sizes[waiting]))
        seen[maybe] = _same_bytes(text, starts[there[maybe]], starts[waiting[maybe]], sizes[waiting[maybe]])
        waiting = waiting[~seen]
        slots[waiting] = (slots[waiting] + 1) & mask
    return np.bincount(row[table[table >= 0]], minlength=rows)


def _counts(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, different words, capitals, code points and symbols of the texts that ``cuts`` bound."""
    classes = _CLASS[text]
    state = np.empty_like(classes)  # before each byte
    state[1:] = _NEXT[classes[:-1]]
    state[cuts[:-1][cuts[:-1] < len(text)]] = OUTSIDE
    output = _OUTPUT[state, classes]

    def places(sign: int) -> np.ndarray:
        return np.flatnonzero(output & sign)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(found, cuts))

    starts = places(WORD_BEGINS)
    last = cuts[1:][np.diff(cuts) > 0]  # a text's last word may reach its end
    ends = np.sort(np.concatenate([places(WORD_ENDED), last[_NEXT[classes[last - 1]] == INSIDE]]))
    row = np.searchsorted(cuts, starts, side="right") - 1
    return (per_text(starts), distinct_words(text, starts, ends, row, len(cuts) - 1),
            *(per_text(places(sign)) for sign in (A_CAPITAL, CODE_POINT, A_SYMBOL)))


def text_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The five counts of each text, by blocks of about a megabyte; a longer text is a block of its own."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _counts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def failed_filters(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text`` that is never NULL) with ``failing``, the letters of the filters A
    to D that it fails, in place of its ``text``."""
    others = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(text_counts(batch.column(len(others))))
            words, distinct, capitals, points, symbols = np.concatenate(parts, axis=1) if parts else np.zeros((5, 0), np.int64)
            fails = np.stack([words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                              100 * capitals > MAX_CAPITAL_PERCENT * points, symbols > 0])
            names = ["".join(letter for i, letter in enumerate("ABCD") if which >> i & 1) for which in range(16)]
            failing = pa.array(names).take(pa.array(np.array([1, 2, 4, 8]) @ fails))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], failing], names=[*others, "failing"])

    schema = docs.select(*others, F.lit("").alias("failing")).schema
    return docs.select(*others, "text").mapInArrow(rows, schema)


def failing_sets(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "source") -> DataFrame:
    """``part, failing, documents, good, toxic``: how many documents of each part fail exactly each
    set of filters, and how many of those are labelled good and toxic.

    A text fails E if a smaller ``key`` has the same one in any part.  NULL texts count as empty,
    a NULL part as the empty string.  Rows that repeat a key with its text count one by one; none
    of them makes another fail E.  Documents without a label are neither good nor toxic.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = failed_filters(docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_id"), text.alias("text")))
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = ["text_id", "part", "failing", "good", "toxic"]  # texts of a part that count the same
    groups = judged.join(marks, "key", "left").fillna(False, ["good", "toxic"]) \
        .groupBy(*alike, "key").agg(F.count("*").alias("n")) \
        .groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("key", "n")).alias("first"))
    # a text has one row for each part and label, however many copies there are
    least = F.min("first.key").over(Window.partitionBy("text_id"))
    firsts = F.when(F.col("first.key") == least, F.col("first.n")).otherwise(0)
    rows = groups.select(*alike[1:], "n", firsts.alias("firsts")).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("failing"), F.col("firsts").alias("documents")),
            F.struct(F.concat("failing", F.lit("E")).alias("failing"), (F.col("n") - F.col("firsts")).alias("documents"))))) \
        .where("documents > 0")
    return rows.groupBy("part", "failing").agg(
        F.sum("documents").alias("documents"), F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"))


def removals(sets: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what is kept after it, what it removes, what it
    would have removed had no earlier one done so, what only it finds, and the good and toxic
    documents it removes; ``shapley`` sums a filter's removals over all orders."""
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))) \
        .withColumn("_filter", F.substring("filter_order", F.col("step"), F.lit(1))) \
        .withColumn("_earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    fails = F.contains("failing", "_filter")
    reached = F.expr("translate(failing, _earlier, '') = failing")

    def total(which: Column, count: str = "documents") -> Column:
        return F.sum(F.when(which, F.col(count)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(F.col("failing") == F.col("_filter")).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
        # of the filters that a text fails, each comes first in equally many orders
        F.sum(F.when(fails, F.col("documents") * (120 / F.length("failing")).cast("long")).otherwise(0)).alias("shapley"))


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the filters remove from ``documents``, by source and order."""
    return removals(failing_sets(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")))
