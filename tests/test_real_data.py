"""Jobs without a SQL statement, checked against plain-Python results on the real tables."""

import itertools
import re
import unicodedata

import regex

from reelrank.operators.credits import credit_edges
from reelrank.plans import  similarity
from reelrank.plans.inputs import clean_table


def _norm(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).strip()).casefold()


def test_near_duplicate_titles_against_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    movies = clean_table(spark, d, "title_basics").where("title_type = 'movie'") \
        .select("title_id", "primary_title").collect()
    sets = {}
    for tid, title in movies:
        words = set(regex.findall(r"[\p{L}\p{N}]+", _norm(title) or ""))
        if words:
            sets[tid] = words
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= 0.7:
            truth[(a, b)] = s
    got = {(r[0], r[1]): r[2] for r in similarity.near_duplicate_titles(spark, d).collect()}
    assert all(p in truth and abs(s - truth[p]) < 1e-12 for p, s in got.items())
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)
