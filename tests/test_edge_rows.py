from pyspark.sql import functions as F

from reelrank.operators.ranking import count_below
from reelrank.plans import crew
from reelrank.plans.inputs import clean_table
from reelrank.plans.ranking import scored_documented
from reelrank.schemas import RATINGS as RATING_LINES
from reelrank.schemas import TITLES as TITLE_LINES

# Made-up titles: a movie with credits and a series whose crew row credits nobody.
TITLES = ["tt1\tmovie\tA\tA\t0\t1999\t\\N\t90\tDrama", "tt2\ttvSeries\tB\tB\t0\t1999\t\\N\t90\tDrama"]
CREW = ["tt1\tnm1,nm2\tnm3", "tt2\t\\N\t\\N"]
PEOPLE = ["nm1\tAnn\t\\N\t\\N\tactor\t\\N", "nm2\t\\N\t\\N\t\\N\tactor\t\\N"]


def test_person_without_a_name_is_not_unresolved(spark, dump_dir):
    d = dump_dir(title_basics=TITLES, title_crew=CREW, name_basics=PEOPLE)
    row = crew.resolve_credits(spark, d).first()
    assert row["unresolved"] == 1  # nm3 has no people line; nm2 has one without a name


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("v"))
        below = count_below(values, "v", partitions=7)
        ranked = sorted((r["v"], r["below"]) for r in below.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [b for _, b in ranked] == list(range(300_000))


def test_person_top_titles_equal_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    scored = scored_documented(clean_table(spark, d, TITLE_LINES), clean_table(spark, d, RATING_LINES), title_type=None)
    scores = {r["title_id"]: r["score"] for r in scored.where("title_type is not null").collect()}
    titles = {}
    for r in crew.credit_edges(spark, d).collect():
        if r["title_id"] in scores:
            titles.setdefault((r["role"], r["person_id"]), set()).add(r["title_id"])
    want = {(*who, rank, t) for who, own in titles.items()
            for rank, t in enumerate(sorted(own, key=lambda t: (-scores[t], t))[:3], 1)}
    rows = crew.person_top_titles(spark, d, n=3).collect()
    assert {(r["role"], r["person_id"], r["rank"], r["title_id"]) for r in rows} == want and len(rows) == len(want)
    assert crew.person_top_titles(spark, d, n=0).count() == 0
