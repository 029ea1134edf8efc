"""The top-titles report.

Literal report (the original job's output): literal ranking, inner join to the literal crew rows
(a ranked title without a crew line disappears and leaves a gap in the ranks), the person whose
id equals the whole directors (writers) field, and known-for titles looked up by substring among
the kept rows only.

Documented report: documented ranking, titles without crew kept, every credit resolved and named
in credit order, and known-for titles of the same type matched by exact id in the whole catalog.

Both end with the same formatting: ``is_adult`` as Yes/No, genres as ``[a,b]`` and empty strings
for missing known-for titles.  The top N is bounded by N rows, so it is broadcast into the joins
with the large tables, and the people table is filtered by a semi join on the credited ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import LOOSE_INTEGER, matches
from reelrank.operators.credits import (
    ROLES, credit_edges, known_for_exact, known_for_substring, resolve_names,
)
from reelrank.operators.joins import materialize, shrink_to_keys
from reelrank.operators.ranking import bounded_broadcast
from reelrank.plans.inputs import CleanCatalog, clean_table, coded_table
from reelrank.plans.ranking import rank_coded, rank_documented
from reelrank.schemas import CREW, PEOPLE, RATINGS, TITLES

REPORT_COLUMNS = ("rank", "primary_title", "original_title", "director_name", "writer_name",
                  "is_adult", "start_year", "runtime_minutes", "genres", "average_rating",
                  "num_votes", "writer_known_for", "director_known_for")


def adult_label(flag: Column) -> Column:
    """'Yes' when the flag is the integer 1, 'No' for anything else including junk and NULL."""
    return F.when(matches(flag, LOOSE_INTEGER) & (flag.try_cast("int") == 1), "Yes").otherwise("No")


def format_list(values: Column) -> Column:
    """A list rendered as ``[a,b]``; a NULL list gives ``[]``."""
    return F.concat(F.lit("["), F.concat_ws(",", values), F.lit("]"))


def format_report(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 13 report columns (after any ``extra`` columns) in their fixed order."""
    return rows.select(
        *extra, F.col("rank").cast("int").alias("rank"), "primary_title", "original_title",
        "director_name", "writer_name", adult_label(F.col("is_adult")).alias("is_adult"),
        "start_year", "runtime_minutes", format_list(F.col("genres")).alias("genres"),
        "average_rating", "num_votes",
        F.coalesce("writer_known_for", F.lit("")).alias("writer_known_for"),
        F.coalesce("director_known_for", F.lit("")).alias("director_known_for"),
    )


def report_order() -> list[Column]:
    return [F.asc("rank"), F.asc_nulls_first("director_name"), F.asc_nulls_first("writer_name")]


# ---------------------------------------------------------------- literal report

def coded_report_rows(titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame,
                      title_type: str = "movie", n: int = 20) -> DataFrame:
    """Unformatted literal report rows with ``title_id`` and the raw known-for values."""
    top = rank_coded(titles, ratings, title_type, n)
    kept = crew.join(bounded_broadcast(top, n), "title_id", "inner")
    kept = materialize(kept)

    credited = kept.select(F.col("directors").alias("id")).unionByName(
        kept.select(F.col("writers").alias("id")))
    # The matched people are read by both role lookups, so they are written once.
    matches_ = materialize(shrink_to_keys(people, "person_id", credited, "id").select(
        "person_id", "name", F.get("known_for", 0).alias("known_text")))
    d = matches_.select(F.col("person_id").alias("_d_id"), F.col("name").alias("director_name"),
                        F.col("known_text").alias("_d_known"))
    w = matches_.select(F.col("person_id").alias("_w_id"), F.col("name").alias("writer_name"),
                        F.col("known_text").alias("_w_known"))
    named = (kept.join(d, F.col("directors") == F.col("_d_id"), "left")
             .join(w, F.col("writers") == F.col("_w_id"), "left"))
    named = materialize(named)

    writer_kf, director_kf = known_for_substring(named, ("_w_known", "_d_known"))
    writer_kf = writer_kf.withColumnRenamed("_known_for", "writer_known_for")
    director_kf = director_kf.withColumnRenamed("_known_for", "director_known_for")
    return (named.join(writer_kf, F.col("title_id") == F.col("_a_id"), "left").drop("_a_id")
            .join(director_kf, F.col("title_id") == F.col("_a_id"), "left").drop("_a_id"))


def top_titles_report(spark: SparkSession, data_dir: str, title_type: str = "movie",
                      n: int = 20) -> DataFrame:
    """The literal report: 13 columns in ascending rank order."""
    rows = coded_report_rows(
        coded_table(spark, data_dir, TITLES), coded_table(spark, data_dir, RATINGS),
        coded_table(spark, data_dir, CREW), coded_table(spark, data_dir, PEOPLE),
        title_type, n)
    return format_report(rows).orderBy(*report_order())


def resolve_known_for(spark: SparkSession, data_dir: str, title_type: str = "movie",
                      n: int = 20) -> DataFrame:
    """The literal known-for lookup per kept top-N title (NULL when nothing matches)."""
    rows = coded_report_rows(
        coded_table(spark, data_dir, TITLES), coded_table(spark, data_dir, RATINGS),
        coded_table(spark, data_dir, CREW), coded_table(spark, data_dir, PEOPLE),
        title_type, n)
    return rows.select("rank", "title_id", "writer_known_for", "director_known_for") \
        .distinct().orderBy("rank")


def ranked_without_crew(spark: SparkSession, data_dir: str, title_type: str = "movie",
                        n: int = 20) -> DataFrame:
    """Ranked titles of the literal top N that have no accepted literal crew line."""
    top = rank_coded(coded_table(spark, data_dir, TITLES), coded_table(spark, data_dir, RATINGS),
                     title_type, n)
    crew_ids = shrink_to_keys(coded_table(spark, data_dir, CREW), "title_id", top, "title_id")
    return (top.join(crew_ids.select("title_id"), "title_id", "left_anti")
            .select("rank", "title_id", "primary_title").orderBy("rank"))


# ---------------------------------------------------------------- documented report

def documented_report_rows(catalog: CleanCatalog, ratings: DataFrame,
                           title_type: str | None = "movie", n: int = 20) -> DataFrame:
    """Unformatted documented report rows (with ``title_id`` and ``title_type``).

    With ``title_type=None`` every type is ranked on its own and the rows of all types returned.
    Crew rows, people and known-for titles are read only for the ids the top N needs: each is a
    clean reading filtered by a size-checked broadcast of those ids before its deduplication.
    """
    titles = catalog.table(TITLES)
    top = materialize(rank_documented(titles, ratings, title_type, n))
    with_crew = top.join(catalog.for_keys(CREW, top, "title_id"), "title_id", "left")
    edges = credit_edges(with_crew.where(
        F.col("directors").isNotNull() | F.col("writers").isNotNull()).select(
        "title_id", "directors", "writers"))
    edges = materialize(edges.join(top.select("title_id", "title_type"), "title_id"))
    people = materialize(catalog.for_keys(PEOPLE, edges, "person_id"))

    names = resolve_names(edges, people)
    known = known_for_exact(edges, people,
                            lambda keys, col: catalog.for_keys(TITLES, keys, col))
    # One row per title for each result, so each is computed and joined once.
    names_wide = names.groupBy("title_id").agg(*[
        F.max(F.when(F.col("role") == role, F.col("names"))).alias(f"{role}_name")
        for role, _ in ROLES])
    known_wide = known.groupBy("title_id").agg(*[
        F.max(F.when(F.col("role") == role, F.col("known_for"))).alias(f"{role}_known_for")
        for role, _ in ROLES])
    return with_crew.join(names_wide, "title_id", "left").join(known_wide, "title_id", "left")


def top_titles_report_documented(spark: SparkSession, data_dir: str, title_type: str = "movie",
                                 n: int = 20) -> DataFrame:
    """The documented report for one title type, in ascending rank order."""
    rows = documented_report_rows(CleanCatalog(spark, data_dir),
                                  clean_table(spark, data_dir, RATINGS), title_type, n)
    return format_report(rows).orderBy(*report_order())


def top_titles_report_all_types(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The documented report of every title type in one job, with a ``title_type`` column."""
    rows = documented_report_rows(CleanCatalog(spark, data_dir),
                                  clean_table(spark, data_dir, RATINGS), None, n)
    return format_report(rows, extra=("title_type",)).orderBy("title_type", *report_order())


def top_titles_report_latest(spark: SparkSession, data_dir: str, title_type: str = "movie",
                             n: int = 20) -> DataFrame:
    """The documented report with ratings refreshed from the daily dumps (latest day wins)."""
    from reelrank.plans.daily import merge_daily_ratings

    ratings = merge_daily_ratings(spark, data_dir).select("title_id", "average_rating", "num_votes")
    rows = documented_report_rows(CleanCatalog(spark, data_dir), ratings, title_type, n)
    return format_report(rows).orderBy(*report_order())
