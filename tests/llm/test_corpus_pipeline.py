import os

import numpy as np
import pytest

import corpus_pipeline
from reelrank.llm import packing
from tests.llm.conftest import DOCUMENTS

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def words(start, n):
    return " ".join(f"{chr(97 + i % 26)}{i:x}" for i in range(start, start + n))


def test_stages_take_effect_and_odd_rows_pass(spark, tables):
    insult = "zorkel"  # invented, so that only the labels make it toxic
    toxic = [(i, f"{words(i * 50, 20)} {insult} {words(i * 50 + 20, 20)}", "en", "s", 1) for i in range(12)]
    clean = [(100 + i, words(10_000 + i * 60, 50), "en", "s", 1) for i in range(12)]
    copies = [(200, clean[3][1], "en", "s", 1), (201, clean[4][1] + " end", None, None, None)]
    passage = words(90_000, 30)
    odd = [(300, passage, "en", "s", 1), (301, None, "en", "s", 1), (302, "", "en", "s", 1), (303, "write to a@b.example", "en", "s", 1)]
    folder = tables(documents=(toxic + clean + copies + odd, DOCUMENTS), benchmark=([(1, passage)], "item_id long, text string"),
                    labels=([(d[0], None, int(d[0] < 100)) for d in (toxic + clean)[1:]], "doc_id long, quality int, toxic int"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {d[0] for d in clean} | {301, 302, 303}
    assert left[303] == "write to [EMAIL]"
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(left)
    encode = packing.token_encoder(os.environ["TOKENIZER_DIR"])
    assert {r.doc_id: np.frombuffer(bytes(r.ids), np.uint32).tolist() for r in packed.collect()} \
        == {i: [*encode(text or "").tolist(), packing.END_OF_DOCUMENT] for i, text in left.items()}


def test_empty_tables(spark, tables):
    folder = tables(documents=([], DOCUMENTS), benchmark=([], "item_id long, text string"),
                    labels=([], "doc_id long, quality int, toxic int"))
    assert corpus_pipeline.run(spark, folder).count() == 0
