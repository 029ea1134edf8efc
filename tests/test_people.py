"""Merged people and title documents against plain Python over the same clean tables."""

import pytest
from reelrank.plans import people as pp
from reelrank.plans.inputs import clean_table
from reelrank.schemas import CREW, PEOPLE, RATINGS, TITLES


def rows(spark, data_dir, table):
    return [r.asDict() for r in clean_table(spark, data_dir, table).collect()]


# People and titles are made up for the test.
PERSONS = ["nm1\tAnn Lee\t1950\t\\N\tactor\ttt1,tt2", "nm2\tANN  lee\t\\N\t\\N\tactor\ttt2", "nm3\tAnn Lee\t1960\t\\N\t\ttt2",
           "nm4\tAnn Lee\t1960\t\\N\t\ttt9", "nm5\tBo\t1950\t\\N\t\ttt1", "nm6\tBo\t1951\t\\N\t\ttt1", "nm7\t\\N\t\\N\t\\N\t\ttt1"]
CREWS = ["tt1\tnm3,nm8,nm3\tnm5", "tt2\tnm1\t\\N"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_hold_titles_ratings_and_named_crew(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    names = {p["person_id"]: p["name"] for p in rows(spark, data_dir, PEOPLE)}
    ratings = {r["title_id"]: r for r in rows(spark, data_dir, RATINGS)}
    crew = {r["title_id"]: r for r in rows(spark, data_dir, CREW)}
    want = {}
    for t in rows(spark, data_dir, TITLES):
        rating, credits = ratings.get(t["title_id"], {}), crew.get(t["title_id"], {})
        lists = {role: None if credits.get(role) is None else [{"person_id": i, "name": names.get(i)} for i in credits[role]]
                 for role in ("directors", "writers")}
        want[t["title_id"]] = t | {"average_rating": rating.get("average_rating"), "num_votes": rating.get("num_votes")} | lists
    got = [r.asDict(recursive=True) for r in pp.catalog_documents(spark, data_dir).collect()]
    assert len(got) == len(want) and {g["title_id"]: g for g in got} == want
