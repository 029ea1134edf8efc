import os
import zlib

import numpy as np
import pytest

from reelrank.llm import packing as p

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = p.hilbert_key(points, bits=3)
    assert sorted(keys) == list(range(512))
    walk = points[np.argsort(keys)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@needs_vocabulary
def test_word_by_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encode = p.token_encoder(TOKENIZERS)
    for text in ["", " ", "a", " a b", "a  b", "it's 12 o'clock!", "a \nb", "a\n b", "tab\t x", "é  ü", "a b ",
                 "x y z", "\n\n", "日本 語 <|im_end|> ok", "a\n\nb c\nd e", "don't 'll", "word " * 99 + "end",
                 "first page<|endoftext|>second page", "a <|endoftext|> b"]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@needs_vocabulary
def test_every_token_lies_in_one_place_with_little_padding(spark, tables):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["the", "olive", "krz", "Ω", "x9"], rng.integers(0, 900))) for _ in range(1500)]
    texts += [None, "", "copy of this", "copy of this", "long text " * 9000]
    docs = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id")]
    folder = tables(documents=(docs, "doc_id long, text string"))
    encode = p.token_encoder(TOKENIZERS)
    rows = p.packed_documents(spark, folder).collect()
    want = sorted((-1 if i is None else i, s, zlib.crc32(ids[s:s + 2048].tobytes()))
                  for i, t in docs for ids in [np.append(encode(t or ""), np.uint32(1))] for s in range(0, len(ids), 2048))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.start, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert sum(r.length for r in rows) > 0.98 * 2048 * (len(sequences) - 1)


@needs_vocabulary
def test_sequences_hold_their_documents_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (2, None, 5)], "doc_id long, text string, length int")
    assert {r.doc_id: np.frombuffer(bytes(r.ids), np.uint32)[-1] for r in p.packed_pieces(docs).collect()} == {1: 1, 2: 1}
    row = p.packed_sequences(docs).first()
    ids = np.frombuffer(bytes(row.ids), np.uint32)
    encode = p.token_encoder(TOKENIZERS)
    for piece in row.pieces:
        want = [*encode("one two"), 1] if piece.doc_id == 1 else [1]
        assert ids[piece.offset:piece.offset + piece.length].tolist() == want
    assert row.n_tokens == len(ids)
    assert p.packed_sequences(docs.limit(0)).count() == 0
