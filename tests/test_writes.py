import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from reelrank.plans import export, ingest, jobs
from tests import golden


def test_run_report_writes_csv_and_quarantine(spark, dump_dir, tmp_path):
    lines = dict(golden.ALL)
    lines["title_ratings"] = golden.RATINGS + ["tt0000009\t\\N\t12"]  # made-up bad line
    d = dump_dir(**lines)
    out = str(tmp_path / "out")
    path = jobs.run_top_titles_report(spark, d, out)
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    q = spark.read.parquet(f"{out}/quarantine")
    assert [(r["table_name"], r["reason"]) for r in q.collect()] == [("title_ratings", "bad_rating")]


def test_export_round_trip_and_partition_overwrite(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    path = str(tmp_path / "titles")
    back = export.export_titles_partitioned(spark, d, path)
    want = export.titles_with_decade(spark, d).select(*export.EXPORT_COLUMNS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    # Rewriting one partition leaves the others in place.
    movies = want.where((F.col("title_type") == "movie") & (F.col("decade") == 1990))
    export.write_titles_partitioned(movies, path)
    again = export.read_titles_partitioned(spark, path)
    assert again.count() == want.count()
    assert any(p.startswith("title_type=movie") for p in os.listdir(path))


def test_later_corrections_and_base_ratings_reach_the_table(spark, tmp_path, dump_dir):
    # Made-up ratings: a correction that lowers a rating, and a changed base rating.
    day, loaded = dt.date(2026, 11, 1), dt.datetime(2026, 11, 2)
    table, quarantine = str(tmp_path / "ratings"), str(tmp_path / "q")
    daily = [(day, loaded, "tt1\t8.0\t100")]
    d = dump_dir(title_ratings=["tt1\t5.0\t9", "tt2\t8.0\t50"], ratings_daily=daily)
    jobs.run_merge_daily_ratings(spark, d, table, quarantine)
    d = dump_dir(title_ratings=["tt1\t5.0\t9", "tt2\t7.0\t40"],
                 ratings_daily=[*daily, (day, loaded + dt.timedelta(hours=1), "tt1\t6.0\t90")])
    jobs.run_merge_daily_ratings(spark, d, table, quarantine)
    got = {tuple(r) for r in jobs.read_current_ratings(spark, table).collect()}
    assert got == {("tt1", 6.0, 90, day), ("tt2", 7.0, 40, None)}


def test_quarantine_forgets_repaired_dumps_and_export_has_one(spark, dump_dir, tmp_path):
    out = str(tmp_path / "out")
    good = "tt1\tmovie\tA\tA\t0\t1999\t\\N\t90\tDrama"
    d = dump_dir(title_basics=[good, "tt2\tshort line"], title_ratings=["tt1\tx\t1"], title_crew=[], name_basics=[])
    jobs.run_quarantine_bad_lines(spark, d, out)
    jobs.run_export_titles_partitioned(spark, d, f"{out}/export")
    assert [r["line"] for r in spark.read.parquet(f"{out}/export/quarantine").collect()] == ["tt2\tshort line"]
    d = dump_dir(title_basics=[good, "tt2\tshort line"], title_ratings=["tt1\t5.0\t1"], title_crew=[], name_basics=[])
    jobs.run_quarantine_bad_lines(spark, d, out)
    assert [r["table_name"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["title_basics"]


def test_all_types_report_writes_one_folder_per_type(spark, dump_dir, tmp_path):
    d = dump_dir(**golden.ALL)
    out = str(tmp_path / "out")
    paths = jobs.run_top_titles_report_all_types(spark, d, out, 20)
    assert sorted(os.path.basename(p) for p in paths) == ["movie_20.csv", "short_20.csv"]
    for p in paths:
        assert len(glob.glob(f"{p}/part-*.csv")) == 1
    movie = spark.read.option("header", True).csv(f"{out}/movie_20.csv")
    assert [r["rank"] for r in movie.collect()] == ["1", "2", "3", "4"]


def test_ingest_and_clean_runs_write_tables_and_quarantine(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    out = str(tmp_path / "out")
    jobs.run_ingest(spark, d, out)
    jobs.run_clean(spark, d, out)
    from reelrank.plans import ingest as ing

    assert spark.read.parquet(f"{out}/clean/title_basics").count() == ing.clean_titles(spark, d).count()
    assert spark.read.parquet(f"{out}/literal/title_ratings").count() == ing.ingest_ratings(spark, d).count()
    tables = {r[0] for r in spark.read.parquet(f"{out}/quarantine").select("table_name").distinct().collect()}
    assert tables <= {"title_basics", "title_ratings", "title_crew", "name_basics"} and tables
    assert {p for p in os.listdir(f"{out}/quarantine") if p[0] not in "._"} == {f"table_name={t}" for t in tables}
