"""Chart history and runtime estimates against plain Python over the jobs they build on."""

import math
from collections import defaultdict

import pytest

from reelrank.plans import regression
from reelrank.plans.inputs import clean_table
from reelrank.schemas import TITLES


def rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runtime_estimates_use_other_titles_and_beat_the_overall_mean(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r["title_id"]: r for r in regression.estimate_runtimes(spark, data_dir).collect()}
    by_type = defaultdict(list)
    for t in clean_table(spark, data_dir, TITLES).collect():
        text = t["runtime_minutes"] or ""
        known = int(text) if text.isascii() and text.isdigit() and len(text) <= 4 and int(text) > 0 else None
        assert got[t["title_id"]]["known_minutes"] == known
        assert got[t["title_id"]]["estimated_minutes"] > 0
        if known:
            by_type[t["title_type"]].append((known, got[t["title_id"]]["estimated_minutes"]))
    all_known = [k for rows in by_type.values() for k, _ in rows]
    mean = sum(all_known) / len(all_known)
    of_type = rmse([(k, sum(x for x, _ in rows) / len(rows)) for rows in by_type.values() for k, _ in rows])
    assert rmse([r for rows in by_type.values() for r in rows]) <= (of_type + rmse([(k, mean) for k in all_known])) / 2


def test_a_single_known_runtime_has_no_estimate_of_its_own(spark, dump_dir):
    lines = [f"tt{i}\tmovie\ta\ta\t0\t\\N\t\\N\t{m}\t\\N" for i, m in enumerate(["90", "\\N", "95 min", "0"])]
    got = regression.estimate_runtimes(spark, dump_dir(title_basics=lines)).collect()
    assert sorted(map(tuple, got)) == [("tt0", 90, None), ("tt1", None, 90.0), ("tt2", None, 90.0), ("tt3", None, 90.0)]
