import math
import random
from pathlib import Path

import numpy as np
import pytest

from reelrank.llm import hard_negatives as hn
from tests.oracle_compare import compare

SQL = (Path(hn.__file__).parent / "hard_negatives.sql").read_text()
SCHEMA = "vec_id long, embedding array<double>, label int, vector string, windows int"


def mined(rows):
    """Every pair is scored."""
    usable = {}
    for key, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ((label + 1) % 10 if key % 7 == 0 else label, [math.floor(256 * x) for x in vector])
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 50:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), key, other == label) for key, (other, v) in usable.items() if key != anchor)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fit = [s for s in scores if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(anchor, positive, rank, key, -p, -n) for rank, (n, key, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_equals_scoring_every_pair(spark, tables, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    rng = random.Random(1)
    # few values make many ties
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)], rng.randrange(3), "?", 0) for i in range(300)]
    rows += [(i, rows[50][1], i % 3, "?", 0) for i in range(300, 420)]  # copies of an anchor
    rows += [(450, None, 1, "?", 0), (500, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1, "?", 0), (550, [math.nan] * 6, 1, "?", 0),
             (600, [math.inf] + [0.0] * 5, 1, "?", 0), (650, [1.0] * 6, None, "?", 0), (700, [0.0] * 6, 1, "?", 0), (750, [1.0] * 6, 9, "?", 0)]
    got = hn.mined_negatives(spark, tables(embeddings=(rows, SCHEMA)))
    assert {tuple(r) for r in got.collect()} == mined(rows)
    assert got.count() == len(mined(rows))


def test_no_vectors_and_repeated_rows(spark, tables):
    assert hn.mined_negatives(spark, tables(embeddings=([], SCHEMA))).count() == 0
    rows = [(i, [1.0 - i / 100, 0.1 * (i % 3)], i % 2, "?", 0) for i in range(40)]
    got = hn.mined_negatives(spark, tables(embeddings=(rows + rows, SCHEMA)))
    assert sorted(map(tuple, got.collect())) == sorted(mined(rows))


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.standard_normal((4000, 3)) * 256).astype(np.int64)

    class Counted(np.ndarray):
        scored = 0

        def __getitem__(self, at):
            Counted.scored += len(at) if isinstance(at, np.ndarray) else 0
            return np.asarray(super().__getitem__(at))

    block = hn.Block(np.arange(4000), np.arange(4000) % 2, vectors)
    block.vectors = vectors.view(Counted)
    anchor = np.array([700, -300, 0])
    (_, ids, scores), = block.best(-1, 0, anchor, [(hn._LEAST + 1, hn._MOST)], True, 5)
    everything = sorted((-int(s), i) for i, s in enumerate(vectors @ anchor) if i % 2 == 0)[:5]
    assert [(-s, i) for i, s in zip(ids.tolist(), scores.tolist())] == everything
    assert Counted.scored < 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    compare(hn.mined_negatives(spark, f"{data_root}/{scale}"), SQL, f"{data_root}/{scale}", ("embeddings",))
