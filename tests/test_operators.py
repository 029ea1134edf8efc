import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import graph, ranking, similarity, sketches, substrings


def test_contains_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab12") for _ in range(rng.randint(0, 12))) for _ in range(60)]
    keys = sorted({"".join(rng.choice("ab12") for _ in range(rng.randint(1, 4)))
                   for _ in range(40)})
    tdf = spark.createDataFrame(list(enumerate(texts)), "tid int, text string")
    kdf = spark.createDataFrame([(k,) for k in keys], "key string")
    got = sorted((r["tid"], r["key"]) for r in substrings.contains_join(tdf, "text", kdf, "key").collect())
    want = sorted((i, k) for i, t in enumerate(texts) for k in keys if k in t)
    assert got == want


def test_count_below_matches_brute_force(spark):
    rng = random.Random(5)
    values = [rng.choice([1.0, 2.5, 2.5, 3.0, 7.25, 9.0]) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: (r["below"], r["rows"]) for r in ranking.count_below(df, "v", 4).collect()}
    want = {v: (sum(1 for x in values if x < v), values.count(v)) for v in set(values)}
    assert got == want


def test_top_n_per_group_is_prefix_of_full_order(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "c") for i in range(30)]
    df = spark.createDataFrame(rows, "g string, i int, s int")
    top = ranking.top_n_per_group(df, ["g"], [F.desc("s"), F.asc("i")], 4)
    got = sorted((r["g"], r["rank"], r["i"]) for r in top.collect())
    want = []
    for g in ("a", "b", "c"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ordered)]
    assert got == sorted(want)


def _random_memberships(seed, rows=40, people=30):
    rng = random.Random(seed)
    out = set()
    for r in range(rows):
        for p in rng.sample(range(people), rng.randint(1, 4)):
            out.add((f"r{r:03d}", f"p{p:03d}"))
    return sorted(out)


def _pairs(members):
    by_row = {}
    for r, p in members:
        by_row.setdefault(r, set()).add(p)
    weights = {}
    for ps in by_row.values():
        for a, b in itertools.permutations(sorted(ps), 2):
            weights[(a, b)] = weights.get((a, b), 0) + 1
    return weights


def test_components_and_hops_match_brute_force(spark):
    members = _random_memberships(11, rows=25, people=40)
    df = spark.createDataFrame(members, "row_id string, person_id string")
    weights = _pairs(members)
    people = sorted({p for _, p in members})
    adj = {p: set() for p in people}
    for a, b in weights:
        adj[a].add(b)

    def bfs(src):
        dist, frontier = {src: 0}, [src]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        return dist

    got = {r["person_id"]: r["component_id"] for r in graph.connected_components(df).collect()}
    assert got == {p: min(bfs(p)) for p in people}
    src = people[0]
    hops = {r["person_id"]: r["hops"] for r in graph.hops_from(df, src).collect()}
    assert hops == bfs(src)
    assert graph.hops_from(df, "nobody").count() == 0


def test_weighted_pagerank_matches_power_iteration(spark):
    members = _random_memberships(7, rows=30, people=25)
    df = spark.createDataFrame(members, "row_id string, person_id string")
    weights = _pairs(members)
    nodes = sorted({a for a, _ in weights})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in weights.items():
        w[idx[a], idx[b]] = c
    out_weight = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * (r / out_weight) @ w
    got = {row["person_id"]: row["rank_score"] for row in graph.weighted_pagerank(df).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_weighted_pagerank_in_blocks_moves_little(spark, monkeypatch):
    monkeypatch.setattr(graph, "MEMBERSHIPS_PER_BLOCK", 5000)
    rng = np.random.default_rng(5)
    pairs = np.unique(np.stack([np.repeat(np.arange(3000), 5), rng.zipf(1.5, 15_000) % 4000]), axis=1)
    pairs = pairs[:, np.bincount(pairs[0])[pairs[0]] > 1]
    row, (people, person) = pairs[0], np.unique(pairs[1], return_inverse=True)
    sizes, n = np.bincount(row), len(people)
    weight = np.bincount(person, sizes[row] - 1)
    r = np.full(n, 1.0 / n)
    for _ in range(300):
        x = (r / weight)[person]
        r = 0.15 / n + 0.85 * np.bincount(person, np.bincount(row, x)[row] - x)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f: f.stat().st_size for d in folders for f in Path(d.getPath()).glob("*/shuffle_*.data")}

    before = shuffled()
    df = spark.createDataFrame([(f"t{a}", f"p{b}") for a, b in pairs.T.tolist()], "row_id string, person_id string")
    got = {s.person_id: s.rank_score for s in graph.weighted_pagerank(df).collect()}
    moved = sum(size for f, size in shuffled().items() if f not in before)
    assert len(got) == n
    assert max(abs(got[f"p{p}"] / score - 1) for p, score in zip(people.tolist(), r.tolist(), strict=True)) < 1e-9
    assert moved < 1000 * len(row)


def test_heavy_hitters_bounds(spark):
    rng = random.Random(2)
    # Made-up skewed ids: one item holds a third of the rows.
    items = ["hot"] * 3000 + [f"w{i % 40}" for i in range(2000)] + \
        [f"c{rng.randint(0, 5000)}" for _ in range(4000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    phi = 0.01
    got = {r["item"]: r["est_count"] for r in sketches.heavy_hitters(df, "item", phi).collect()}
    total = len(items)
    counts = {x: items.count(x) for x in set(items)}
    for x, c in counts.items():
        if c >= phi * total:
            assert x in got
        if c < 0.9 * phi * total:
            assert x not in got
    for x, est in got.items():
        assert abs(est - counts[x]) <= 0.001 * total


def test_near_duplicates_recall_and_exactness(spark):
    rng = random.Random(9)
    vocab = [f"w{i}" for i in range(60)]
    base = [rng.sample(vocab, rng.randint(3, 8)) for _ in range(40)]
    items = []
    for i, b in enumerate(base):
        items.append((f"a{i:03d}", b))
        variant = list(b)
        if rng.random() < 0.5:
            variant = variant[:-1]
        items.append((f"b{i:03d}", variant))
    items.append(("c000", base[0]))
    df = spark.createDataFrame(items, "id string, words array<string>")
    got = {(r["id_a"], r["id_b"]): r["similarity"]
           for r in similarity.near_duplicate_sets(df, "id", "words", 0.7).collect()}

    def jac(a, b):
        a, b = set(a), set(b)
        return len(a & b) / len(a | b)

    truth = {}
    for (i, a), (j, b) in itertools.combinations(items, 2):
        s = jac(a, b)
        truth[(min(i, j), max(i, j))] = s
    for pair, s in got.items():
        assert pair[0] < pair[1]
        assert s >= 0.7 and abs(s - truth[pair]) < 1e-12
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert sum(1 for p in strong if p in got) >= 0.9 * len(strong)


@pytest.mark.parametrize("max_hot", [1, 12])
def test_top_similar_sets_matches_brute_force(spark, max_hot):
    rng = random.Random(21)
    sets = []
    for i in range(120):
        s = set(rng.sample(range(40), rng.randint(1, 4)))
        if rng.random() < 0.6:
            s.add(99)  # a member shared by most items
        if rng.random() < 0.3:
            s.add(98)
        sets.append((f"t{i:03d}", [f"m{x}" for x in sorted(s)]))
    df = spark.createDataFrame(sets, "id string, crew array<string>")
    k = 3
    got = sorted((r["id"], r["rank"], r["other_id"], round(r["similarity"], 12)) for r in
                 similarity.top_similar_sets(df, "id", "crew", k, hot_degree=10,
                                             max_hot_per_item=max_hot).collect())
    want = []
    for t, a in sets:
        scored = []
        for u, b in sets:
            if u == t:
                continue
            inter = len(set(a) & set(b))
            if inter:
                scored.append((-inter / len(set(a) | set(b)), u))
        for rank, (neg, u) in enumerate(sorted(scored)[:k], start=1):
            want.append((t, rank, u, round(-neg, 12)))
    assert got == sorted(want)


def test_few_links_are_followed_without_shuffles(spark, monkeypatch):
    plans, checkpoint = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    chain = spark.range(40).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 101L, 100L"))
    got = {r.node: r.root for r in graph.least_reachable(chain).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), 101: 100}
    assert len(plans) > 2 and not any("hashpartitioning" in plan for plan in plans[1:])


def test_candidates_are_compared_before_they_are_moved(spark, monkeypatch):
    from reelrank.operators import joins

    plans, keep = [], joins.materialize
    monkeypatch.setattr(joins, "materialize", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or keep(df))
    sets = spark.createDataFrame([("a", ["x", "y", "z", "w"]), ("b", ["x", "y", "z"]), ("c", ["x", "q"])], "id string, words array<string>")
    assert [tuple(r) for r in similarity.near_duplicate_sets(sets, "id", "words").collect()] == [("a", "b", 0.75)]
    plan = next(p for columns, p in plans if columns == ["_ga", "_gb", "similarity"])
    assert plan.count("Join") == 1
