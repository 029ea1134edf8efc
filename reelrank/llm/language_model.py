"""Log probabilities of whole texts under a subword lattice.

A word may be cut into the pieces of an existing subword vocabulary in many ways; its probability
is the sum over all of them, found by one forward recursion in log space.  Pieces are weighted by
how often the vocabulary's own tokenizer uses them in the distinct words of the training texts.
Words of the training texts are edges of the lattice as well: a word seen c times keeps c - 0.75
counts, and what that frees goes to the piecewise readings, which also cover words never seen.

Counting and scoring are per distinct word.  The commonest words are looked up in each task; all
others are joined with the table of words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

PIECES = "piece_bpe_32k.model"
#: Longest piece considered, in UTF-8 bytes.
PIECE_BYTES = 16
DISCOUNT = 0.75
END_SHARE = 0.01
#: Most words that are sent to every task.
COMMON_WORDS = 1 << 17
_FLUSH = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_dir: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))


def _piece_bytes(tokenizer) -> list[bytes]:
    """Each piece as bytes, a word's beginning as a space; control pieces are empty."""
    out = []
    for i in range(tokenizer.get_piece_size()):
        piece = tokenizer.id_to_piece(i)
        if tokenizer.is_byte(i):
            out.append(bytes([int(piece[3:5], 16)]))
        else:
            out.append(b"" if tokenizer.is_control(i) or tokenizer.is_unknown(i) else piece.replace("▁", " ").encode())
    return out


class Lattice:
    """Sums the probabilities of all ways to cut a word into weighted pieces."""

    def __init__(self, pieces: list[bytes], counts: np.ndarray):
        weights = Counter()
        for piece, count in zip(pieces, counts, strict=True):
            if 0 < len(piece) <= PIECE_BYTES:
                weights[piece] += float(count) + 0.1
        total = sum(weights.values())
        left = {self._hash(p): np.log(w / total) for p, w in weights.items()}
        self.layers = []  # tables by hash bits; keys that share a slot go to the next
        while left:
            shift = np.uint64(4 * len(self.layers))
            keys, values, rest = np.zeros(1 << 20, np.uint64), np.full(1 << 20, -np.inf, np.float32), {}
            for key, value in left.items():
                slot = int((np.uint64(key) << shift) >> np.uint64(44))
                if keys[slot]:
                    rest[key] = value
                else:
                    keys[slot], values[slot] = key, value
            self.layers.append((shift, keys, values))
            left = rest

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for c in piece:
            h = (h * int(_BASE) + c + 1) % (1 << 64)
        return int(Lattice._spread(np.array([h], np.uint64))[0])

    @staticmethod
    def _spread(h: np.ndarray) -> np.ndarray:
        return (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        hashes = self._spread(hashes)
        out = np.full(hashes.shape, -np.inf, np.float32)
        for shift, keys, values in self.layers:
            slots = ((hashes << shift) >> np.uint64(44)).astype(np.int64)
            np.copyto(out, values[slots], where=keys[slots] == hashes)
        return out

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's marginal probability."""
        out = np.zeros(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            size = int(sizes[order[at]])
            end = min(int(np.searchsorted(sizes[order], size, side="right")), at + max(1, 50_000 // (size + 1)))
            own = order[at:end]
            text = np.frombuffer(b"".join(b" " + words[i] for i in own), np.uint8).reshape(len(own), size + 1)
            out[own] = self._forward(text)
            at = end
        return out

    def _forward(self, text: np.ndarray) -> np.ndarray:
        rows, size = text.shape
        codes = text.astype(np.uint64) + np.uint64(1)
        # weights[:, e, PIECE_BYTES - n]: of the n bytes that end at e
        weights = np.full((rows, size, PIECE_BYTES), -np.inf, np.float32)
        hashes = codes
        for n in range(1, min(PIECE_BYTES, size) + 1):
            if n > 1:
                hashes = hashes[:, :-1] * _BASE + codes[:, n - 1 :]
            weights[:, n - 1 :, PIECE_BYTES - n] = self._weights(hashes)
        reached = np.full((rows, PIECE_BYTES + size), -np.inf)
        reached[:, PIECE_BYTES - 1] = 0
        for e in range(size):
            ways = reached[:, e : e + PIECE_BYTES] + weights[:, e]
            most = ways.max(axis=1)
            reached[:, PIECE_BYTES + e] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
        return reached[:, -1]


def _words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of anything but ASCII white space."""
    return text.lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, count``: each distinct word and how often texts marked ``train`` have it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                               names=["word", "count"])
            counts.clear()
            return batch

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = _words(text.as_py())
                if train:
                    counts.update(words)
                else:
                    for word in set(words):
                        counts.setdefault(word, 0)
                if len(counts) > _FLUSH:
                    yield flush()
        yield flush()

    return texts.select("text", "train").mapInArrow(rows, "word binary, count long") \
        .groupBy("word").agg(F.sum("count").alias("count"))


def piece_counts(words: DataFrame, tokenizer_dir: str) -> np.ndarray:
    """How often the tokenizer uses each piece in the distinct words with a count."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_dir)
        total = np.zeros(tokenizer.get_piece_size(), np.int64)
        for batch in batches:
            texts = batch.column(0).cast(pa.string()).to_pylist()
            for ids in tokenizer.encode(texts, num_threads=1):
                for i in ids:
                    total[i] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    table = words.where("count > 0").select("word").mapInArrow(rows, "piece long, n long") \
        .groupBy("piece").agg(F.sum("n").alias("n")).toArrow()  # at most a row for each piece
    counts = np.zeros(_tokenizer(tokenizer_dir).get_piece_size())
    counts[table["piece"].to_numpy()] = table["n"].to_numpy()
    return counts


def text_log_probabilities(docs: DataFrame, key: str, train: Column, tokenizer_dir: str) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key, train, n_tokens, n_known, train_tokens,
    base_score, score``.

    ``train`` says which rows the model learns from.  Scores are log10 probabilities of the
    text's words and one end: ``base_score`` by add-one smoothed word counts, ``score`` by the
    lattice.  NULL and empty texts are an end alone.  Without training rows the pieces' equal
    weights decide.  Repeated rows count and are scored one by one; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    counted = materialize(word_counts(texts))
    ends = texts.where("train").count()
    seen, total = counted.where("count > 0").agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    types, tokens = seen + (ends > 0), total + ends
    lattice = Lattice(_piece_bytes(_tokenizer(tokenizer_dir)), piece_counts(counted, tokenizer_dir))
    freed = DISCOUNT * types / tokens if tokens else 1.0

    def score(counts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """log10 of the share a word keeps plus its piecewise readings, for any word length."""
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(counts - DISCOUNT, 0) / max(tokens, 1))
        return np.logaddexp(whole, np.log(freed) + pieces) / np.log(10)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = lattice.log_probability(batch.column(0).to_pylist()) + np.log(1 - END_SHARE)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score(batch.column(1).to_numpy(), pieces))], names=["word", "count", "score"])

    words = materialize(counted.mapInArrow(score_words, "word binary, count long, score double"))
    # the least power of two above which at most COMMON_WORDS words lie
    sizes = words.where("count > 0").groupBy(F.floor(F.log2("count")).cast("int").alias("power")).count().collect()
    least = min((p for p, _ in sizes if sum(n for q, n in sizes if q >= p) <= COMMON_WORDS), default=62)
    common = words.where(F.col("count") >= F.lit(2 ** least)).toArrow()
    common_words = {w: i for i, w in enumerate(common["word"].to_pylist())}
    smoothing = np.log10(tokens + types + 1)
    common_base = np.append(np.log10(common["count"].to_numpy() + 1.0), 0.0)
    common_score = np.append(common["score"].to_numpy().astype(float), 0.0)
    end_score = float(score(np.array([ends]), np.array([np.log(END_SHARE)]))[0])
    end_base = float(np.log10(ends + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, summing its common words, and one for each of its other words."""
        get = common_words.get
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                row, word, times, n_tokens, known, base, scored, text_at = ([] for _ in range(8))
                for i, (row_id, text) in enumerate(zip(part.column(0).to_pylist(), part.column(1), strict=True)):
                    own = _words(text.as_py())
                    index = np.array([get(w, -1) for w in own], np.int64)
                    others = Counter(w for w, i in zip(own, index.tolist(), strict=True) if i < 0) if (index < 0).any() else {}
                    row += [row_id] * (1 + len(others))
                    text_at += [i, *[None] * len(others)]
                    word += [b" %d" % row_id, *others]
                    times += [0, *others.values()]
                    n_tokens += [len(own) + 1, *[0] * len(others)]
                    known += [int((index >= 0).sum()) + (ends > 0), *[0] * len(others)]
                    base += [float(common_base[index].sum()) + end_base, *[0.0] * len(others)]
                    scored += [float(common_score[index].sum()) + end_score, *[0.0] * len(others)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.int64()), pa.array(word, pa.binary()), *(pa.array(c, pa.int64()) for c in (times, n_tokens, known)),
                     pa.array(base), pa.array(scored), *(part.column(c).take(pa.array(text_at, pa.int64())) for c in (2, 3))],
                    names=["row", "word", "times", "n_tokens", "known", "base", "scored", "key", "train"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    key_type = numbered.schema["key"].dataType.simpleString()
    parts = numbered.select("row", "text", "key", "train").mapInArrow(
        look_up, "row long, word binary, times long, n_tokens long, known long, base double, scored double, "
        f"key {key_type}, train boolean")
    joined = parts.join(words.where(F.col("count") < F.lit(2 ** least)), "word", "left")
    times = F.col("times")
    # the row's key comes along, since numbering the texts again might number them differently
    sums = joined.groupBy("row").agg(
        F.max("key").alias("key"), F.max("train").alias("train"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("count") > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("base"),
        F.sum(F.col("scored") + times * F.coalesce("score", F.lit(0.0))).alias("score"))
    return sums.select(
        F.col("key").alias(key), "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(smoothing)).alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log probability; a seventh of the documents, by id, is held out.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = text_log_probabilities(docs, "doc_id", ~held_out, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
