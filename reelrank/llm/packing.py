"""Training sequences of neighbouring documents, packed along a space-filling curve.

Each document's tokens are hashed to a vector of a few dimensions, whose place on a Hilbert curve
orders the documents so that similar ones lie close together.  Documents longer than a sequence
are cut; full pieces are sequences of their own, and the remainders are packed, largest first,
with others from the same stretch of the curve.

Places are worked out from lengths and curve keys alone.  Then each piece's token ids go to their
sequence, compressed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 10
#: Remainders packed together: more give less padding, fewer give closer neighbours.
STRETCH = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"

#: How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids each worker remembers.
KNOWN_WORDS = 500_000


def _plainly_spaced(text: str) -> bool:
    """Whether white space is single spaces and line feeds only, none of them next to another or
    at an end.  Other white space isn't printable."""
    return text.strip() == text and text.replace("\n", "").isprintable() \
        and not any(pair in text for pair in ("  ", "\n\n", " \n", "\n "))


@lru_cache(maxsize=2)
def token_encoder(tokenizer_dir: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, remembering the ids of words seen before.

    Between two characters that aren't white space, a single space always starts a new token, so
    a text may be encoded word by word.  Texts that contain an added token, such as
    ``<|endoftext|>``, are left to the tokenizer file, which gives it an id of its own.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER))
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    begins_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
    begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
    known: dict[str, bytes] = {}

    def learn(words: list[str]) -> Iterator[bytes]:
        """Ids of each word, from one call: a token that starts with a space begins a word."""
        found = np.array(encode(" " + " ".join(words)), np.uint32)
        data, cuts = found.tobytes(), [*(np.flatnonzero(begins_word[found]) * 4).tolist(), len(found) * 4]
        for word, lo, hi in zip(words, cuts, cuts[1:], strict=True):
            if len(word) < 32 and len(known) < KNOWN_WORDS:  # the common words come early
                known[word] = data[lo:hi]
            yield data[lo:hi]

    def ids(text: str) -> np.ndarray:
        if any(token in text for token in added):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if not _plainly_spaced(text):
            return np.array(encode(text), np.uint32)
        first, *words = text.split(" ")
        found = list(map(known.get, words))
        if None in found:
            new = learn([w for w, f in zip(words, found, strict=True) if f is None])
            found = [next(new) if f is None else f for f in found]
        return np.frombuffer(np.array(encode(first), np.uint32).tobytes() + b"".join(found), np.uint32)

    return ids


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one row each, of ``bits`` a coordinate."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of each level, from the coarsest
        p = q - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(x[i] & q, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turned ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _projection(tokens: int = 1 << 16) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((tokens, DIMENSIONS)).astype(np.float32)


def _squeezed(ids: np.ndarray) -> bytes:
    """Ids under 65,536, compressed."""
    return pa.Codec("zstd", compression_level=6).compress(ids.astype("<u2").tobytes(), asbytes=True)


def _unsqueezed(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 2 * n, "zstd", asbytes=True), "<u2")


def token_pieces(docs: DataFrame, key: str, tokenizer_dir: str) -> DataFrame:
    """``key, start, length, doc_tokens, curve, ids`` for pieces of at most a sequence; ``ids`` are
    the piece's token ids, compressed."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, projection = token_encoder(tokenizer_dir), _projection()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, start, length, total, ids, vectors = [], [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    tokens = encode(text.as_py() or "")
                    vectors.append(projection[tokens & 0xFFFF].mean(axis=0) if len(tokens) else np.zeros(DIMENSIONS))
                    tokens = np.append(tokens, np.uint32(END_OF_DOCUMENT))
                    for s in range(0, len(tokens), SEQUENCE_TOKENS):
                        piece = tokens[s : s + SEQUENCE_TOKENS]
                        row.append(i)
                        start.append(s)
                        length.append(len(piece))
                        total.append(len(tokens))
                        ids.append(_squeezed(piece))
                # means of random vectors lie around 0; tanh spreads them over the grid
                points = ((np.tanh(np.array(vectors) * 3) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
                columns = [part.column(0).take(pa.array(row)), *(pa.array(c, pa.int64()) for c in (
                    start, length, total, hilbert_key(points)[row])), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "length", "doc_tokens", "curve", "ids"])

    keyed = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(rows, f"key {key_type}, start long, length long, doc_tokens long, curve long, ids binary")


def _fill(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each remainder: largest first, each into the fullest it fits."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros(0, np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        fits = np.where(room >= lengths[i], room, SEQUENCE_TOKENS + 1)
        best = int(fits.argmin()) if len(room) else 0
        if not len(room) or fits[best] > SEQUENCE_TOKENS:
            best = len(room)
            room = np.append(room, SEQUENCE_TOKENS)
        sequence[i], offset[i] = best, SEQUENCE_TOKENS - room[best]
        room[best] -= lengths[i]
    return sequence, offset


def placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` (gapless from 0) and ``offset``; other columns stay.

    The curve is cut into stretches of STRETCH remainders: rows are ranked by range slices, which
    are counted first, so no task sees more than a slice.
    """
    pieces = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    # ties of the curve, such as copies, are spread by hash, which also splits large groups
    order = F.shiftleft("curve", 63 - DIMENSIONS * BITS) + F.shiftrightunsigned(F.xxhash64("_piece"), 1 + DIMENSIONS * BITS)
    light = materialize(pieces.select("_piece", "length", order.alias("_order")))
    remainders = light.where(F.col("length") < SEQUENCE_TOKENS)
    n = remainders.count()
    slices = max(1, n // (64 * STRETCH))
    # written once: evaluated again, range partitioning may cut elsewhere
    sliced = materialize(remainders.repartitionByRange(slices, "_order").withColumn("_slice", F.spark_partition_id()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds, lengths = lists.offsets.to_numpy(), lists.values.field(2).to_numpy()
            ids = lists.values.field(1)
            for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                sequence, offset = _fill(lengths[lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * int(hi - lo))), batch.column(1).take(pa.array([i] * int(hi - lo))),
                     ids.slice(lo, hi - lo), pa.array(sequence), pa.array(offset)],
                    names=["_slice", "_stretch", "_piece", "_sequence", "offset"])

    rank = F.row_number().over(Window.partitionBy("_slice").orderBy("_order", "_piece")) - 1
    stretches = sliced.withColumn("_stretch", F.floor(rank / STRETCH).cast("int")).groupBy("_slice", "_stretch") \
        .agg(F.array_sort(F.collect_list(F.struct("_order", "_piece", "length"))).alias("rows"))
    filled = materialize(stretches.mapInArrow(
        fill, "_slice int, _stretch int, _piece long, _sequence long, offset long"))
    full = light.where(F.col("length") == SEQUENCE_TOKENS).select(
        (-1 - F.shiftright("_piece", 33)).cast("int").alias("_slice"), F.lit(0).alias("_stretch"), "_piece",
        (F.row_number().over(Window.partitionBy(F.shiftright("_piece", 33)).orderBy("_piece")) - 1)
        .cast("long").alias("_sequence"), F.lit(0).cast("long").alias("offset"))
    placed_light = materialize(filled.union(full))
    groups = placed_light.groupBy("_slice", "_stretch").agg((F.max("_sequence") + 1).alias("n"))
    slice_first = groups.groupBy("_slice").agg(F.sum("n").alias("n")).select("_slice", F.coalesce(F.sum("n").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_a"))
    firsts = groups.select("_slice", "_stretch", F.coalesce(F.sum("n").over(Window.partitionBy("_slice").orderBy(
        "_stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_b")).join(slice_first, "_slice")
    numbered = placed_light.join(firsts, ["_slice", "_stretch"]).select(
        "_piece", (F.col("_a") + F.col("_b") + F.col("_sequence")).alias("sequence_id"), "offset")
    return pieces.join(numbered, "_piece").drop("_piece")


def packed_sequences(docs: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """``sequence_id, n_tokens, ids, pieces``: whole sequences, their token ids as little-endian
    32-bit integers and the ``(offset, key, start, length, doc_tokens)`` they were made from.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.  NULL and empty texts are one
    end-of-document token; repeated rows are packed one by one; other columns are ignored.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(_unsqueezed(p["ids"], p["length"]).astype("<u4").tobytes() for p in parts) for parts in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary()), batch.column(3)],
                                             names=["sequence_id", "n_tokens", "ids", "pieces"])

    pieces = placed(token_pieces(docs, key, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col("key").alias(key), "start", "length", "doc_tokens", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.transform("parts", lambda p: F.struct(p["length"].alias("length"), p["ids"].alias("ids"))).alias("parts"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
    return sequences.mapInArrow(join, sequences.select("sequence_id", "n_tokens", F.lit(b"").alias("ids"), "pieces").schema)


def packed_pieces(docs: DataFrame, key: str = "doc_id", tokenizer_dir: str | None = None) -> DataFrame:
    """Each piece of every row of ``docs`` (with a ``text``), cut out of its training sequence:
    where it lies, its ``length``, and its token ``ids`` with their checksum."""
    def cut(piece: Column) -> Column:
        return F.struct(piece[key].alias("key"), piece["start"].alias("start"), piece["doc_tokens"].alias("doc_tokens"), piece["offset"].alias("offset"),
                        F.substring(F.col("ids"), (piece["offset"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")).alias("ids"))

    pieces = packed_sequences(docs, key, tokenizer_dir).select("sequence_id", F.explode(F.transform("pieces", cut)).alias("piece"))
    return pieces.select("sequence_id", "piece.*").select(
        F.col("key").alias(key), "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all ``documents`` in their sequences, without their token ids."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("ids")
