import random
import re
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import filter_audit as fa
from tests.oracle_compare import compare

SQL = (Path(fa.__file__).parent / "filter_audit.sql").read_text()


def counted(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def audited(docs, labels):
    """Every filter applied one after another, in every order."""
    least = {}
    for key, text, _ in docs:
        least[text or ""] = min(key, least.get(text or "", key))
    fails = []
    for key, text, _ in docs:
        words, distinct, capitals, points, symbols = counted(text or "")
        fails.append({"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * points,
                      "D": symbols > 0, "E": key > least[text or ""]})
    out = {}
    for order in map("".join, permutations("ABCDE")):
        left = list(range(len(docs)))
        for step, letter in enumerate(order, 1):
            for part in {d[2] or "" for d in docs}:
                mine = [i for i in range(len(docs)) if (docs[i][2] or "") == part]
                gone = [i for i in mine if i in left and fails[i][letter]]
                out[part, order, step] = [
                    sum(i in left for i in mine) - len(gone), len(gone), sum(fails[i][letter] and i not in left for i in mine),
                    sum(fails[i][letter] and sum(fails[i].values()) == 1 for i in mine),
                    *(sum(labels.get(docs[i][0], (0, 0))[which] == 1 for i in gone) for which in (0, 1))]
            left = [i for i in left if not fails[i][letter]]
    for (part, order, step), row in out.items():
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == order[step - 1]))
    return {(*k, *v) for k, v in out.items()}


def test_equals_filters_applied_one_by_one(spark, tables):
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "NATO", "x" * 30, "$5", "🙂", *(f"w{i}" for i in range(80))]
    docs = [(i, " ".join(rng.choices(vocabulary[rng.randrange(5):], k=rng.choice([3, 60, 90]))), rng.choice("xy")) for i in range(12)]
    docs += [(20, None, "x"), (21, "", None), (22, " \n", "y"), (23, docs[0][1], None), (24, docs[0][1], "y"), (23, docs[0][1], None)]
    labels = [(0, 1, None), (1, 0, 1), (2, 1, 1), (23, 1, 0), (24, 0, 1), (99, 1, 1)]
    data = tables(documents=([d + ("?",) for d in docs], "doc_id long, text string, source string, part string"),
                  labels=(labels, "doc_id long, quality int, toxic int"))
    got = fa.audited_documents(spark, data)
    assert {tuple(r) for r in got.collect()} == audited(docs, {k: (q, t) for k, q, t in labels})


def test_no_documents_give_no_rows(spark, tables):
    data = tables(documents=([], "doc_id long, text string, source string"), labels=([], "doc_id long, quality int, toxic int"))
    assert fa.audited_documents(spark, data).count() == 0


def test_counts_of_odd_and_very_long_texts():
    rng = random.Random(4)
    texts = ["", "a", " a", "a ", "a a", "é É\x0bé", "A" * 5, "   ", "#", *(
        "".join(rng.choices("ab A\n$é🙂", k=rng.randrange(50))) for _ in range(300)), " ".join(f"w{i % 70_000}" for i in range(300_000)), "z"]
    got = np.concatenate(list(fa.text_counts(pa.array(["cut off", *texts])[1:])), axis=1)
    assert [tuple(map(int, column)) for column in got.T] == [counted(t) for t in texts]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(fa, "span_hashes", lambda text, starts, ends: np.zeros(len(starts), np.uint64))
    got = np.concatenate(list(fa.text_counts(pa.array(["ab ba ab bb", "ab ab", ""]))), axis=1)
    assert got[1].tolist() == [3, 1, 0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    compare(fa.audited_documents(spark, f"{data_root}/{scale}"), SQL, f"{data_root}/{scale}", ("documents", "labels"))
