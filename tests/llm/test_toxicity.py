import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.llm import toxicity as t


def test_marginals_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    field = t.Field(np.zeros(0, np.uint64), np.zeros(0), 0.0, -0.7, 0.4, 1.3)
    bounds = np.array([0, 5, 5, 6, 9])
    emissions = rng.normal(size=9)
    before, after = field.odds(emissions, bounds)
    got = before * after / (1 + before * after)
    step = {(0, 0): 0.0, (0, 1): field.enter, (1, 0): field.leave, (1, 1): field.stay}
    for lo, hi in itertools.pairwise(bounds):
        weights = {tags: np.exp(sum(e for e, tag in zip(emissions[lo:hi], tags) if tag)
                                + sum(step[pair] for pair in itertools.pairwise(tags)))
                   for tags in itertools.product((0, 1), repeat=int(hi - lo))}
        for i in range(hi - lo):
            want = sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values())
            assert abs(got[lo + i] - want) < 1e-9


def test_held_out_accuracy_spans_and_odd_rows(spark, tables):
    rng = random.Random(8)
    vocabulary = [a + b + c for a in "bdfglm" for b in "aeé" for c in ("rt", "nd", "ss", "")]
    insults = ["zorkel", "zorkeling", "vubbert"]  # invented, so that only the labels make them toxic
    docs, labels = [], []
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randrange(5, 60))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults).upper() + "!")
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs += [(900, None), (901, ""), (902, "?!"), (903, "é zorkel"), (903, "é zorkel"), (None, "bart"), (904, "bart " * 50_000)]
    labels += [(900, None), (None, 1), (5, 0)]
    folder = tables(documents=(docs, "doc_id long, text string"), labels=(labels, "doc_id long, toxic int"))
    rows = t.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(docs)
    out = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in out) >= 0.97 * len(out)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].score for i in (900, 901, 902)] == [0, 0, 0]
    assert [tuple(s) for s in by_id[903].spans] == [(2, 8)]
    assert by_id[904].predicted == 0


def test_insults_in_one_of_a_hundred_toxic_texts_are_learned(spark):
    rng = random.Random(2)
    vocabulary = [a + b + c + d for a in "bdfglm" for b in "aeou" for c in ("rt", "nd", "ss", "lk") for d in "aeio"]

    def text(*insult):
        words = rng.choices(vocabulary, k=20)
        words[7:7] = insult
        return " ".join(words)

    # invented insults: one in most toxic texts, ten others in twelve each
    rare = [f"quzz{c}x" for c in "abcdefghij"]
    insults = [w for w in rare for _ in range(12)] + ["zorkel"] * 880
    texts = [text(w) for w in insults] + [text() for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(insults)).cast("int").alias("toxic"))
    field = t.fit_toxicity(docs, labels, F.lit(True))
    new = [text(w) for w in rare] + [text() for _ in range(300)]
    rows = t.tag_documents(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), field, "doc_id").collect()
    assert all((r.score >= t.THRESHOLD) == (r.doc_id < len(rare)) for r in rows)


def test_fitting_takes_little_memory_for_each_word():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(100)) for _ in range(1500)]
    toxic = [i % 5 == 0 for i in range(len(texts))]
    texts = [f"{text} zorkel" if bad else text for text, bad in zip(texts, toxic, strict=True)]  # an invented insult
    sample = pa.table({"text": texts, "toxic": toxic})
    t._fitted(sample.slice(0, 10))  # fills the table of powers, which stays
    tracemalloc.start()
    try:
        field = t._fitted(sample)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(field.keys)
    assert peak < 250 * 100 * len(texts)  # bytes


def test_without_labels_nothing_is_toxic(spark, tables):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "y")], "doc_id long, text string, _id string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    kept = t.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2
    assert t.without_toxic(docs.limit(0), labels).count() == 0
