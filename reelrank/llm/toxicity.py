"""Toxic spans by a linear-chain conditional random field.

Each word of a text is tagged toxic or not.  What speaks for a tag are the word and its first
letters (inflected and compound insults share those), its neighbours and the tag of the word before.  The
forward-backward recursion gives every word's marginal probability; a document's score is its
highest, and the words above one half are the offending spans.

The field learns from tagged words.  ``tag_words`` derives the tags from labelled documents: a
word or beginning is toxic if toxic documents use it in so many more contexts than clean ones that
chance can't explain it.  Rare insults pass this test too, as clean documents are the larger part of
the sample.  Counting contexts, not documents, keeps copies of one text from marking its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import ALNUM, Block, mix, word_blocks

#: Most clean and most toxic documents that the field is fitted on.  Once those of a label have so
#: many characters together, no more are taken.
SAMPLE_DOCUMENTS = (4000, 1000)
SAMPLE_CHARS = 4_000_000
THRESHOLD = 0.3

HEADS = (5, 6)
#: Weights closer to 0 than this are left out of a fitted field.
LEAST_WEIGHT = 0.1
_FILTER_BITS = 22
#: A word is toxic if toxic documents use it in so many contexts and so many times as often as clean
#: ones, and if not more than so many words would do that by chance.  Words in fewer contexts can't
#: be tagged, so they don't count among those that may differ by chance.
CONTEXTS = 4
RATIO = 20
BY_CHANCE = 0.05
STEPS = 60
_GROUP_WORDS = 1 << 20


def _features(block: Block) -> np.ndarray:
    """A row of hashes for each template: the word, its beginnings, and the words before and after."""
    before, after = np.zeros_like(block.words), np.zeros_like(block.words)
    before[1:], after[:-1] = block.words[:-1], block.words[1:]
    filled = np.diff(block.bounds) > 0
    before[block.bounds[:-1][filled]] = after[block.bounds[1:][filled] - 1] = 0
    hashes = [block.words, *(block.heads(n) for n in HEADS), before, after]
    return np.stack([mix(h + np.uint64(i)) for i, h in enumerate(hashes)])


@dataclass
class Field:
    """Weights of a toxic tag: for features (sorted hashes) and for tags that follow each other."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    enter: float  # clean, then toxic
    leave: float
    stay: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        out = np.full(features.shape[1], self.bias)
        if len(self.keys):
            shift = np.uint64(64 - _FILTER_BITS)
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[(self.keys >> shift).astype(np.int64)] = True
            for hashes in features:
                at = np.flatnonzero(known[(hashes >> shift).astype(np.int64)])
                place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
                out[at] += np.where(self.keys[place] == hashes[at], self.weights[place], 0)
        return out

    def odds(self, emissions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word the odds of a toxic tag given the words up to it, and given those after.

        All texts advance together, longest first, so the steps are as many as the longest has."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = bounds[:-1][order], sizes[order]
        push = np.exp(np.clip(emissions, -50, 50))
        enter, leave, stay = np.exp([self.enter, self.leave, self.stay])
        before, after = np.empty_like(push), np.ones_like(push)
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        last = np.zeros(0)
        for t in range(longest):
            at = starts[: active[t]] + t
            last = push[at] if t == 0 else push[at] * (enter + last[: active[t]] * stay) / (1 + last[: active[t]] * leave)
            before[at] = last
        for t in range(longest - 2, -1, -1):
            following = starts[: active[t + 1]] + t + 1
            ahead = push[following] * after[following]
            after[following - 1] = (leave + stay * ahead) / (1 + enter * ahead)
        return before, after

    def marginals(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        before, after = self.odds(emissions, bounds)
        return before * after / (1 + before * after)


def _numbered(features: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each template the distinct hashes of all blocks, and which of them each word has."""
    for rows in zip(*features, strict=True):
        used, slots = np.unique(np.concatenate(rows), return_inverse=True)
        yield used, slots.astype(np.int32)


def fit_field(features: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, tags: np.ndarray) -> Field:
    """Maximum likelihood of the tagged words, with a small penalty on weights (Adam steps)."""
    ends = np.cumsum([len(used) for used, _ in features])
    theta = np.zeros(ends[-1] + 4)
    theta[-4] = -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    follows = np.ones(len(tags), dtype=bool)
    follows[bounds[:-1][np.diff(bounds) > 0]] = False
    second = np.flatnonzero(follows)
    was, now = tags[second - 1], tags[second]
    for step in range(1, STEPS + 1):
        field = Field(np.zeros(0, np.uint64), theta[:0], *theta[-4:])
        weights = np.split(theta[:-4], ends[:-1])
        emissions = theta[-4] + sum(own[slots] for own, (_, slots) in zip(weights, features, strict=True))
        before, after = field.odds(emissions, bounds)
        p = before * after / (1 + before * after)
        ahead = np.exp(np.clip(emissions[second], -50, 50)) * after[second]
        enter, leave, stay = np.exp([field.enter, field.leave, field.stay])
        odds = before[second - 1]
        ways = np.stack([enter * ahead, odds * leave, odds * stay * ahead])
        ways /= 1 + ways.sum(axis=0)
        error = p - tags
        gradient = np.concatenate([*(np.bincount(slots, error, minlength=len(used)) for used, slots in features), np.zeros(4)]) + 0.01 * theta
        gradient[-4:] = [error.sum(), (ways[0] - (~was & now)).sum(), (ways[1] - (was & ~now)).sum(), (ways[2] - (was & now)).sum()]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        theta -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    kept = np.flatnonzero(np.abs(theta[:-4]) >= LEAST_WEIGHT)
    keys = np.concatenate([used for used, _ in features])[kept]
    order = np.argsort(keys)
    return Field(keys[order], theta[kept[order]], *map(float, theta[-4:]))


def tag_words(features: list[tuple[np.ndarray, np.ndarray]], words: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words to tag, from whole texts that are labelled toxic or not."""
    of_toxic = np.repeat(toxic, np.diff(bounds))
    context = np.concatenate([[0], words[:-1]]).astype(np.uint64)
    share = max(of_toxic.sum(), 1) / max((~of_toxic).sum(), 1)
    tags = np.zeros(len(words), dtype=bool)
    for used, slots in features[: 1 + len(HEADS)]:
        bits = len(used).bit_length()
        shift = np.uint64(64 - bits)
        pairs = np.unique(slots.astype(np.uint64) << shift | context >> np.uint64(bits + 1) << np.uint64(1) | of_toxic)
        clean, toxic_uses = [np.bincount((pairs[pairs & np.uint64(1) == label] >> shift).astype(np.int64), minlength=len(used))
                             for label in (0, 1)]
        # log-likelihood ratio against equal use in both; chance exceeds x with a probability of about exp(-x)
        uses = np.maximum(clean + toxic_uses, 1)
        tested = max((clean + toxic_uses >= CONTEXTS).sum(), 1)
        surprise = sum(n * np.log(np.maximum(n, 1) / (uses * part)) for n, part in (
            (toxic_uses, share / (1 + share)), (clean, 1 / (1 + share))))
        tags |= ((toxic_uses >= CONTEXTS) & (toxic_uses > RATIO * share * clean) & (surprise > np.log(tested / BY_CHANCE)))[slots]
    return tags & of_toxic


def _grouped(texts: pa.Array) -> Iterator[list[Block]]:
    """Blocks of about a million words together."""
    blocks: list[Block] = []
    for block in word_blocks(texts, ALNUM):
        blocks.append(block)
        if sum(len(b.words) for b in blocks) > _GROUP_WORDS:
            yield blocks
            blocks = []
    if blocks:
        yield blocks


def _bounds(sizes: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _fitted(sample: pa.Table) -> Field:
    if not any(sample["toxic"].to_pylist()):
        return Field(np.zeros(0, np.uint64), np.zeros(0), -10.0, 0.0, 0.0, 0.0)
    words, sizes, hashes = zip(*((b.words, np.diff(b.bounds), _features(b)) for b in word_blocks(sample["text"], ALNUM)), strict=True)
    features = list(_numbered(hashes))
    del hashes  # five times as large as the words
    bounds = _bounds(sizes)
    tags = tag_words(features, np.concatenate(words), bounds, sample["toxic"].to_numpy().astype(bool))
    return fit_field(features, bounds, tags)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column, key: str = "doc_id") -> Field:
    """A field from a sample of the labelled documents: ``labels`` has ``key`` and ``toxic``, and
    ``train``, an expression over ``labels``, says which may be used.  Rows without a label are
    left out; without any toxic document nothing is toxic.  One task fits the field and returns its
    weights."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b.select(["text", "toxic"]) for b in batches]
        if found:
            f = _fitted(pa.Table.from_batches(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.keys.tobytes()]), pa.array([f.weights.tobytes()]), pa.array([[f.bias, f.enter, f.leave, f.stay]])],
                names=["keys", "weights", "others"])

    usable = labels.where(train & F.col("toxic").isNotNull() & F.col(key).isNotNull())
    ids = None
    for label in (0, 1):  # at most SAMPLE_DOCUMENTS rows, so they may be broadcast
        some = usable.where(F.col("toxic") == label).select(F.col(key).alias("id"), F.lit(label == 1).alias("toxic")) \
            .orderBy(F.xxhash64("id")).limit(SAMPLE_DOCUMENTS[label])
        ids = some if ids is None else ids.union(some)
    texts = docs.select(F.col(key).alias("id"), F.col("text").cast("string").alias("text"))
    earlier = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "text").rowsBetween(Window.unboundedPreceding, -1)
    sample = texts.join(F.broadcast(ids), "id").dropDuplicates(["text"]) \
        .withColumn("before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))) \
        .where(F.col("before") < SAMPLE_CHARS).select("text", "toxic")
    fitted = sample.repartition(1).mapInArrow(fit, "keys binary, weights binary, others array<double>").first()
    if fitted is None:
        return _fitted(pa.table({"text": pa.array([], pa.string()), "toxic": pa.array([], pa.bool_())}))
    return Field(np.frombuffer(fitted["keys"], np.uint64), np.frombuffer(fitted["weights"]), *fitted["others"])


def tag_documents(docs: DataFrame, field: Field, key: str) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key, score, spans``.

    ``score`` is the highest marginal of a toxic word, 0 for texts without words (NULL, empty);
    ``spans`` are the ``(start, end)`` offsets, in code points, of words more likely toxic than
    not.  Repeated rows are tagged one by one; other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in _grouped(batch.column(1)):
                # features take more memory than all else, so only those of one block are held
                p = field.marginals(np.concatenate([field.emissions(_features(b)) for b in blocks]), _bounds([np.diff(b.bounds) for b in blocks]))
                at = 0
                for block in blocks:
                    own = p[at : at + len(block.words)]
                    at += len(block.words)
                    sizes = np.diff(block.bounds)
                    score = np.zeros(block.rows)
                    if len(own):
                        score[sizes > 0] = np.maximum.reduceat(own, block.bounds[:-1][sizes > 0])
                    hit = np.flatnonzero(own > 0.5)
                    row = np.searchsorted(block.bounds, hit, side="right") - 1
                    spans = pa.StructArray.from_arrays(
                        [pa.array(block.characters(block.starts[hit], row)), pa.array(block.characters(block.ends[hit], row))],
                        names=["start", "end"])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(block.first, block.rows), pa.array(score), pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(hit, block.bounds).astype(np.int32)), spans)],
                        names=["key", "score", "spans"])

    keyed = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(rows, f"key {key_type}, score double, spans array<struct<start:long,end:long>>") \
        .withColumnRenamed("key", key)


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents, by id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    field = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~_held_out())
    return tag_documents(docs, field, "doc_id").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, that score below the threshold."""
    field = fit_toxicity(docs, labels, F.lit(True))
    texts = docs.where(F.col("text").isNotNull()).select(F.md5(F.col("text").cast("binary")).alias("_text"), "text")
    toxic = tag_documents(texts, field, "_text").where(F.col("score") >= THRESHOLD).select(F.col("_text").alias("_toxic")).distinct()
    return docs.join(toxic, F.md5(docs["text"].cast("binary")) == toxic["_toxic"], "left_anti")
