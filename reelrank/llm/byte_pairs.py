"""Byte-pair encoding of whole tables through their distinct words, and decoding by a join.

A text may be cut where white space begins, or punctuation after a letter, without changing its
tokens.  So blocks of texts are cut into such words, each distinct word of a block is encoded once,
and its ids go back to every place that has it.  Texts are encoded where they are read: most words
of a large table are rare, so moving them to meet their copies costs more than encoding them again.
Decoding joins ids with their pieces of bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
#: Most bytes of text in a block, unless a single text is longer.
BLOCK_BYTES = 1 << 22
#: The tokenizer's own answers take far more memory than the ids, so they are fetched bit by bit.
WORDS_AT_ONCE = 1 << 13
#: Texts decoded at once; each id takes some 30 bytes meanwhile.
TEXTS_AT_ONCE = 1 << 9
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
#: Underscores and bars are left alone, because added tokens such as <|endoftext|> hold them.
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^`{}~"))


def tokenizer_file() -> str:
    """The vocabulary in the environment's TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(numbers: np.ndarray) -> bytes:
    """Integers by planes of their bytes, which compress well, after their count."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def _word_starts(text: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the words of UTF-8 texts begin, which begin at ``cuts`` themselves.

    A word begins with ASCII white space that follows anything else, and with ASCII punctuation that
    follows an ASCII letter or digit.  Characters of three bytes from U+1000 on, and those of two
    below U+00C0, may be white space too, so nothing begins after them.
    """
    before = np.concatenate([np.zeros(3, np.uint8), text])
    one, two, three = (before[3 - i : len(before) - i] for i in (1, 2, 3))
    perhaps_white = _WHITE[one] | ((one >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))))
    begins = (_WHITE[text] & ~perhaps_white) | (_PUNCTUATION[text] & _LETTER[one])
    begins[cuts[:-1][np.diff(cuts) > 0]] = True
    return np.flatnonzero(begins)


def _word_ids(words: pa.Array, tokenizer: str) -> pa.ListArray:
    """The token ids of each of some distinct words."""
    none = pa.array([], pa.list_(pa.int32()))
    parts = (words.slice(i, WORDS_AT_ONCE).to_pylist() for i in range(0, len(words), WORDS_AT_ONCE))
    return pa.concat_arrays([none, *(pa.array([e.ids for e in _tokenizer(tokenizer).encode_batch_fast(part, add_special_tokens=False)], none.type)
                                     for part in parts)])


def encoded(docs: DataFrame, key: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """``key, ids`` for each row of ``docs``: the token ids of its ``text``.

    ``tokenizer`` is the file of a byte-level vocabulary.  NULL and empty texts have no ids.  Repeated
    rows are encoded one by one; other columns are ignored.  The string of an added token, such as
    ``<|endoftext|>``, gets that token's id.
    """
    tokenizer = tokenizer or tokenizer_file()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            first = 0
            while first < len(texts):
                last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
                last = min(max(last, first + 1), len(texts))
                cuts = offsets[first : last + 1] - offsets[first]
                text = np.frombuffer(data or b"", np.uint8)[offsets[first] : offsets[last]]
                starts = _word_starts(text, cuts)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(text))), pa.py_buffer(text)).dictionary_encode()
                ids = _word_ids(words.dictionary, tokenizer).take(words.indices)
                ends = ids.offsets.take(pa.array(np.searchsorted(starts, cuts)))
                yield pa.RecordBatch.from_arrays([keys.slice(first, last - first), pa.ListArray.from_arrays(ends, ids.values)], names=["key", "ids"])
                first = last

    keyed = docs.select(F.col(key).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return keyed.mapInArrow(rows, f"key {keyed.schema['key'].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


@lru_cache(maxsize=2)
def pieces(tokenizer: str) -> pa.Array:
    """The bytes of every id of the vocabulary, in order of ids."""
    # Byte-level vocabularies write a byte as itself if it is printable, else as the next free character.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = _tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(byte_of.get, token)) if all(c in byte_of for c in token) else token.encode()
    return pa.array(found, pa.large_binary())


def with_decoded(rows: DataFrame, ids: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` stand for, in place of any such column.

    Each id is joined with its piece; a table of them is as long as the vocabulary, so every task
    holds it whole.  NULL and empty lists give the empty text, ids outside the vocabulary nothing,
    and bytes that aren't UTF-8 the replacement character.
    """
    tokenizer = tokenizer or tokenizer_file()
    kept = [c for c in rows.columns if c != text]
    others = [c for c in kept if c != ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.chunked_array([pieces(tokenizer), pa.array([b""], pa.large_binary())]).combine_chunks()
        for whole in batches:
            for first in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                lists = batch.column(0)
                known = np.concatenate([lists.flatten().to_numpy(), [-1]])
                known[(known < 0) | (known >= len(table))] = len(table) - 1
                _, offsets, data = table.take(pa.array(known)).buffers()
                ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])]
                data = memoryview(data or b"")
                texts = [str(data[lo:hi], "utf-8", "replace") for lo, hi in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["ids", *plain, "text"])

    # plain names meanwhile: others may hold dots
    plain = [f"c{i}" for i in range(len(others))]
    inner = rows.select(*[F.col(f"`{c}`") for c in (ids, *others)]).toDF("ids", *plain)
    names = dict(zip((*others, ids), (*plain, "ids"), strict=True))
    return inner.mapInArrow(decode, inner.withColumn("text", F.lit("")).schema) \
        .select(*[F.col(names[c]).alias(c) for c in kept], F.col("text").alias(text))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each of the ``documents`` has, with digests of its ids and of the text decoded from them."""
    rows = with_decoded(encoded(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
