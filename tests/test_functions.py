from pyspark.sql import functions as F

from reelrank.functions import lines as L
from reelrank.operators import clean, coded
from reelrank.operators.ranking import (
    eligible_titles, ranking_order, top_n, with_global_baseline, with_score,
)
from reelrank.plans.report import adult_label, format_list
from reelrank.schemas import RATING_SPEC, TITLE_SPEC


def test_adult_label(spark):
    values = ["1", "01", "+1", "0", "2", "yes", "", "\\N", "1.0", "-1", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(adult_label(F.col("v"))).collect()]
    assert got == ["Yes", "Yes", "Yes", "No", "No", "No", "No", "No", "No", "No", "No"]


def test_format_list(spark):
    df = spark.createDataFrame([(["a", "b"],), ([""],), (["\\N"],), (None,)], "g array<string>")
    assert [r[0] for r in df.select(format_list(F.col("g"))).collect()] == ["[a,b]", "[]", "[\\N]", "[]"]


def test_line_helpers(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("",), ("\t\t",), ("x,y\tz",), ("tconst\tq",)],
                               "line string")
    rows = df.select(
        L.split_all(F.col("line")).alias("all"),
        L.split_dropping_trailing(F.col("line")).alias("java"),
        L.cut_at_first_comma(F.col("line")).alias("cut"),
        L.line_kind(F.col("line")).alias("kind")).collect()
    assert [r["all"] for r in rows] == [["a", "b", "", ""], [""], ["", "", ""], ["x,y", "z"],
                                        ["tconst", "q"]]
    assert [r["java"] for r in rows] == [["a", "b"], [""], [""], ["x,y", "z"], ["tconst", "q"]]
    assert [r["cut"] for r in rows] == ["a\tb\t\t", "", "\t\t", "x", "tconst\tq"]
    assert [r["kind"] for r in rows] == ["data", "blank", "data", "data", "header"]


def test_split_list_and_missing(spark):
    df = spark.createDataFrame([("a,,b",), ("\\N",), ("",), (",",), (None,)], "v string")
    rows = df.select(L.split_list(F.col("v")).alias("l"),
                     L.null_if_missing(F.col("v")).alias("n")).collect()
    assert [r["l"] for r in rows] == [["a", "b"], None, None, [], None]
    assert [r["n"] for r in rows] == ["a,,b", None, None, ",", None]


def test_readings_and_ranking_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    titles_lines = spark.read.parquet(f"{d}/title_basics.parquet")
    ratings_lines = spark.read.parquet(f"{d}/title_ratings.parquet")

    def run(parts):
        t = clean.read_clean(titles_lines.repartition(parts), TITLE_SPEC)
        r = clean.read_clean(ratings_lines.repartition(parts), RATING_SPEC)
        scored = with_score(with_global_baseline(eligible_titles(t, r, "movie")))
        ranked = top_n(scored, 25, ranking_order())
        literal = coded.read_coded(titles_lines.repartition(parts), TITLE_SPEC)
        return (sorted(tuple(x) for x in ranked.select("rank", "title_id", "score").collect()),
                literal.count(), t.count())

    assert run(1) == run(7)
