import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import byte_pairs as bp

SCHEMA = "doc_id long, text string, ids string, word string"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bp.tokenizer_file())


def odd_texts():
    rng = random.Random(11)
    signs = ["a", "Zé", "don't", "I'LL", "3.5", " ", "  ", "\n", "\r\n", "\t", "\x85", "\xa0", " ", "　", "᠎", "\x1c", "​", "é", "ß",
             "中文", "🙂", "👩‍👩‍👧", "é", "<|endoftext|>", "<|", "|>", "_", "'s", "'", "...", "\x00", "½", "٣", "ਕੀ", " ", "$"]
    return ["".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(400)]


def test_same_ids_and_texts_as_the_tokenizer(spark, tokenizer):
    rows = [(i, text, "x", "y") for i, text in enumerate(odd_texts())]
    rows += [(1000, None, "x", "y"), (1001, "", None, None), (1002, "ab " * 300_000 + "z" * 5000, "", ""), rows[3], rows[3], (None, "no key", "", "")]
    got = bp.with_decoded(bp.encoded(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    want = [(key, tokenizer.encode(text or "", add_special_tokens=False).ids) for key, text, *_ in rows]
    want = [(key, ids, tokenizer.decode(ids, skip_special_tokens=False)) for key, ids in want]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("texts", [[], [None], [None, ""]])
def test_tables_without_words(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, bp.with_decoded(bp.encoded(docs)).collect())) == [(i, [], "") for i in range(len(texts))]


def test_decodes_any_ids_and_keeps_other_columns(spark, tokenizer):
    rng = random.Random(2)
    lists = [[rng.randrange(50257) for _ in range(30)] for _ in range(50)] + [[]]
    rows = [(i, ids, "old") for i, ids in enumerate(lists)] + [(90, None, "old"), (91, [-1, 10 ** 6, 64], "old")]
    got = {r["a.b"]: r["text"] for r in bp.with_decoded(spark.createDataFrame(rows, "`a.b` long, ids array<int>, text string")).collect()}
    want = {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)}
    assert got == want | {90: "", 91: tokenizer.decode([64])}


def test_each_distinct_word_is_listed_once_a_block_and_words_make_up_the_text():
    text = "the cat, the dog; the end".encode()
    starts = bp._word_starts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    words = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
    assert words == [b"the", b" cat", b",", b" the", b" dog", b";", b" the", b" end"]
    codes = pa.array(words).dictionary_encode().indices.to_numpy()
    assert bp._unpacked(bp._packed(codes)).tolist() == [0, 1, 2, 3, 4, 5, 3, 6]


def test_texts_are_encoded_where_they_are_read(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    plan = bp.encoded(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def test_texts_of_several_blocks_keep_their_own_ids(spark, tokenizer):
    texts = ["the cat sat", "", "on the mat " * (bp.BLOCK_BYTES // 10), "the cat", None, "mat, cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.ids for r in bp.encoded(docs).collect()} \
        == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
