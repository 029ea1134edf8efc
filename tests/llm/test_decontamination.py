import hashlib
import random
import re

from reelrank.llm import decontamination as d

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if (k := tuple(w[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[k]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_equals_brute_force(spark, tables):
    rng = random.Random(5)
    vocabulary = ["a", "Bé", "c3", "dd", "ß", "x" * 40]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(n)) for i, n in enumerate([0, 1, 4, 5, 9, 12, 13, 14, 30, 30])] + [(10, None), (11, "- ?!"), (12, say(40))]
    items.append((13, items[8][1]))
    docs = [(i, say(rng.randrange(0, 60))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "…"), (63, say(500) + ", " + items[8][1].upper() + "\n" + say(300)),
             (63, items[9][1]), (64, " ".join(items[12][1].split()[5:20])), (65, " ".join(items[12][1].split()[5:17]))]
    docs += [docs[5], (66, "z " * 300_000)]
    spread = items[:1] + items[6:]
    for chosen in (items, spread, []):
        got = d.contaminated_documents(spark, tables(
            documents=(docs, "doc_id long, text string"), benchmark=(chosen, "item_id long, text string")))
        assert sorted(map(tuple, got.collect())) == brute_force(docs, chosen)


def test_removes_only_contaminated_rows_and_keeps_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "x"), (1, None, "y"), (2, "clean text", "z"), (3, "", None), (4, "clean text", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id int, text string")
    kept = d.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == set(rows[1:])
    assert kept.count() == 4
