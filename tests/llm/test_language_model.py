import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import language_model as lm

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_lattice_sums_all_segmentations():
    pieces = {b" ": 3, b" a": 5, b"a": 2, b"b": 4, b"ab": 1, b"aba": 7, b"\xc3": 1, b"\xa9": 1}
    lattice = lm.Lattice(list(pieces), np.array(list(pieces.values())))
    total = sum(pieces.values()) + 0.1 * len(pieces)

    def brute(text):
        if not text:
            return 1.0
        return sum((pieces[text[:n]] + 0.1) / total * brute(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)

    words = [b"a", b"abab", b"b", "é".encode(), b"aba", b"ababab", b"ba", b"x", b"a" * 3000]
    with np.errstate(all="ignore"):
        got = lattice.log_probability(words)
    for word, value in zip(words[:7], got, strict=False):
        assert math.isclose(value, math.log(brute(b" " + word)), rel_tol=1e-5)
    assert -np.inf < got[8] < -1000


@needs_vocabulary
@pytest.mark.parametrize("common", [lm.COMMON_WORDS, 2])
def test_counts_equal_brute_force_and_held_out_texts_are_likelier_than_by_words(spark, tables, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    rng = random.Random(2)
    syllables = ["the", "on", "ing", "er", "é", "tion"]
    say = lambda n: " ".join("".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3]))) for _ in range(n))
    docs = [(i, say(rng.randrange(0, 80))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, " \n"), (203, "THE É\x0bOn"), (203, "THE É\x0bOn"), (None, "new word"), (205, "x" * 5000)]
    counts, held = Counter(), {}
    for i, text in docs:
        held[i] = zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
        if not held[i]:
            counts.update([*(text or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    rows = lm.scored_documents(spark, tables(documents=(docs, "doc_id long, text string"))).collect()
    assert len(rows) == len(docs)
    want = {}
    for i, text in docs:
        tokens = [*(text or "").encode().lower().split(), None]
        want[i] = (held[i], len(tokens), sum(counts[t] > 0 for t in tokens), n,
                   sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
    for r in rows:
        assert tuple(r)[1:5] == want[r.doc_id][:4]
        assert math.isclose(r.base_score, want[r.doc_id][4], rel_tol=1e-9)
        assert -math.inf < r.score < 0
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) - 0.5 * sum(r.n_tokens for r in out)


@needs_vocabulary
def test_empty_table(spark, tables):
    assert lm.scored_documents(spark, tables(documents=([], "doc_id long, text string"))).count() == 0
