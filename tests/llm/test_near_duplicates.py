import random

from pyspark.sql import functions as F

from reelrank.llm import near_duplicates as nd


def shingles(text, k):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set()


def brute_force(docs, k, percent=80):
    sets = [shingles(t, k) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return sorted((d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(docs, sets, group))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice("uvwxyz") * 3
    return " ".join(words)


def test_equals_brute_force(spark, tables):
    rng = random.Random(3)
    vocabulary = [a + b for a in "abcdéf" for b in "ghijkl"]
    docs = []
    for base in range(12):  # groups of two to many, edited lightly and heavily
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        docs += [edited(rng, words, rng.randrange(0, 5)) for _ in range(rng.choice([1, 2, 3, 8]))]
    hub = rng.choices(vocabulary, k=100)  # copies alike to the original but not to each other
    docs += [" ".join(hub)] + [edited(rng, hub, 2) for _ in range(60)]
    docs += [None, "", " \n", None, "a", "A", "a b", "a b c", "A b\nc", "a b c d", docs[0], docs[0].upper(), "long " * 200_000]
    order = rng.sample(range(1000), len(docs))
    docs = list(zip(order, docs))
    got = nd.document_groups(spark, tables(documents=(docs, "doc_id long, text string"))).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 4)


def test_one_of_each_group_stays_with_its_columns(spark):
    a = " ".join(f"w{i}" for i in range(60))
    rows = [(5, a, "x"), (5, a, "x"), (3, a + " more", "y"), (7, None, "z"), (7, None, "z"), (8, "other text", None), (None, a, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string")
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[2], rows[3], rows[4], rows[5]], key=str)
    twice = nd.without_near_duplicates(docs.where("doc_id = 5"))
    assert [tuple(r) for r in twice.collect()] == [rows[0]]
    assert nd.without_near_duplicates(docs.where(F.lit(False))).count() == 0


def test_copies_unlike_the_centre_of_a_large_node_are_linked(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", 16)
    rng = random.Random(5)
    hub = [f"w{i}" for i in range(300)]
    moved = hub[:275] + [f"x{i}" for i in range(25)]
    far = hub[:250] + [f"z{i}" for i in range(25)] + moved[275:]  # alike to the moved copy only
    docs = [(i, edited(rng, hub, 3)) for i in range(49)] + [(49, " ".join(moved)), (50, " ".join(far)), (51, " ".join(f"y{i}" for i in range(300)))]
    profiles = nd._profiles(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", 4).checkpoint()
    ids = {r.key: r.set_id for r in profiles.collect()}
    root = F.when(F.col("key") < 50, F.lit(ids[0])).otherwise(F.col("set_id"))
    node = profiles.select("set_id", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("node"), "signature", "n_bytes", root.alias("root"))
    texts = profiles.join(spark.createDataFrame(docs, "key long, text string"), "key").select("set_id", "text")
    # in few partitions, blocks could meet whatever their keys
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "37"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert [(r.a, r.b) for r in nd._links_across(node, lambda named: texts, 4, 80).collect()] == [(ids[50], ids[49])]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
