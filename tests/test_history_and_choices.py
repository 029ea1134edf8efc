"""Misspelt names, rating history, vote jumps, choices and core crews against plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelrank.plans import choices, history
from reelrank.plans.inputs import clean_table
from reelrank.schemas import RATINGS, TITLES


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def spellings(people):
    found = {}
    for a, b in itertools.combinations(people, 2):
        if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2:
            found.setdefault(a, []).append((d, b))
            found.setdefault(b, []).append((d, a))
    out = set()
    for name, near in found.items():
        better = min(((d, -people[o], o) for d, o in near if people[o] > people[name]), default=(None, None, None))
        out.add((name, people[name], len(near), better[2], better[0]))
    return out


def least_cost_cuts(paces):
    """Every way to cut is tried."""
    n = len(paces)
    price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(paces)) / (n - 1) / 2
    ways = []
    for chosen in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        ends = [0, *chosen, n]
        cost = sum(float(np.var(paces[a:b]) * (b - a)) for a, b in itertools.pairwise(ends)) + price * len(chosen)
        ways.append((cost, chosen))
    least = min(cost for cost, _ in ways)
    return list(min((c for cost, c in ways if cost <= least * (1 + 1e-9) + 1e-15), key=lambda c: (len(c), c)))


def test_cuts_have_the_least_cost():
    rng = random.Random(8)
    series = [[1.0] * 5, [1 / 3] * 9, [0.0, 0.0, 5.0], [0, 10, 0, 10, 0, 10], [1, 1, 1, 50, 50, 50, 1, 1, 1], [5, 5, 5, -100, 5, 5, 5]]
    series += [[rng.choice([0, 1, 2]) + rng.choice([0, 0, 40]) * (i > 5) for i in range(rng.randrange(3, 11))] for _ in range(60)]
    for paces in series:
        assert history.cuts(np.array(paces, float)) == least_cost_cuts(np.array(paces, float)), paces


def test_samples_follow_the_votes_and_the_seed(spark, dump_dir):
    # Titles and votes are made up for the test.
    votes = {f"tt{i}": v for i, v in enumerate([500, 300, 150, 50])}
    data_dir = dump_dir(title_basics=[f"{t}\tmovie\tA\tA\t0\t2000\t\\N\t90\t\\N" for t in votes] + ["tt9\t\\N\tB\tB\t0\t2000\t\\N\t90\t\\N"],
                        title_ratings=[f"{t}\t5.0\t{v}" for t, v in votes.items()] + ["tt9\t5.0\t1"])
    runs, first = 60, Counter()
    for seed in range(runs):
        rows = choices.sample_titles_by_votes(spark, data_dir, 3, seed).collect()
        assert sorted((r.title_type or "", r.draw) for r in rows) == [("", 1), ("movie", 1), ("movie", 2), ("movie", 3)]
        first.update(r.title_id for r in rows if r.draw == 1 and r.title_type)
    for title, v in votes.items():
        p = v / 1000
        assert abs(first[title] - runs * p) <= 4 * math.sqrt(runs * p * (1 - p)) + 1


def test_whole_small_types_are_drawn(spark, data_root):
    data_dir = f"{data_root}/odd"
    rated = clean_table(spark, data_dir, TITLES).join(clean_table(spark, data_dir, RATINGS).where("num_votes > 0"), "title_id")
    want = {r[0]: min(r[1], 100) for r in rated.groupBy("title_type").count().collect()}
    got = choices.sample_titles_by_votes(spark, data_dir).groupBy("title_type").agg(F.count("*"), F.max("draw")).collect()
    assert {r[0]: r[1] for r in got} == want == {r[0]: r[2] for r in got}


def cores(rows):
    joined = {p: set() for row in rows for p in row}
    for row in rows:
        for a, b in itertools.permutations(set(row), 2):
            joined[a].add(b)
    core = dict.fromkeys(joined, 0)
    for k in range(1, len(joined)):
        left = set(joined)
        while weak := {p for p in left if len(joined[p] & left) < k}:
            left -= weak
        core.update(dict.fromkeys(left, k))
    return {(p, len(others), core[p]) for p, others in joined.items()}
