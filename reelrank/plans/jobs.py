"""Complete jobs: compute, then write results and quarantines to an output folder.

Each function here runs one job end to end the way a scheduler would call it, with input and
output folders as arguments.  The computations are the ``DataFrame`` builders of the other plan
modules; this module adds the writes.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import clean, coded
from reelrank.operators import daily as dl
from reelrank.operators.joins import materialize
from reelrank.plans import crew, export, ingest, people, report
from reelrank.plans.inputs import clean_table
from reelrank.schemas import CREW, DUMP_TABLES, PEOPLE, RATINGS, SPECS
from reelrank.sinks.files import (
    read_winners, write_quarantine, write_report_csv, write_reports_by_type, write_table,
    write_winners,
)
from reelrank.sources.dumps import read_daily, read_lines


def run_top_titles_report(spark: SparkSession, data_dir: str, output_dir: str,
                          title_type: str = "movie", n: int = 20) -> str:
    """Literal report to ``<output_dir>/<type>_<N>.csv`` and its rejected lines to
    ``<output_dir>/quarantine`` (partitioned by dump table)."""
    write_quarantine(ingest.ingest_rejects(spark, data_dir), f"{output_dir}/quarantine")
    return write_report_csv(report.top_titles_report(spark, data_dir, title_type, n),
                            output_dir, title_type, n)


def run_top_titles_report_documented(spark: SparkSession, data_dir: str, output_dir: str,
                                     title_type: str = "movie", n: int = 20) -> str:
    """Documented report to ``<output_dir>/<type>_<N>.csv`` and the clean reading's invalid
    lines to ``<output_dir>/quarantine``."""
    write_quarantine(ingest.quarantine_bad_lines(spark, data_dir), f"{output_dir}/quarantine")
    return write_report_csv(report.top_titles_report_documented(spark, data_dir, title_type, n),
                            output_dir, title_type, n)


def run_top_titles_report_latest(spark: SparkSession, data_dir: str, output_dir: str,
                                 title_type: str = "movie", n: int = 20) -> str:
    """Documented report with ratings refreshed from the daily dumps, as one CSV file."""
    return write_report_csv(report.top_titles_report_latest(spark, data_dir, title_type, n),
                            output_dir, title_type, n)


def run_top_titles_report_all_types(spark: SparkSession, data_dir: str, output_dir: str,
                                    n: int = 20) -> list[str]:
    """Documented report of every title type: one ``<type>_<N>.csv`` folder per type."""
    write_quarantine(ingest.quarantine_bad_lines(spark, data_dir), f"{output_dir}/quarantine")
    return write_reports_by_type(report.top_titles_report_all_types(spark, data_dir, n),
                                 output_dir, n)


def run_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Literal typed tables of all four dumps, plus their rejected lines."""
    for table in DUMP_TABLES:
        lines = read_lines(spark, data_dir, table)
        write_table(coded.read_coded(lines, SPECS[table]), f"{output_dir}/literal/{table}")
    write_quarantine(ingest.ingest_rejects(spark, data_dir), f"{output_dir}/literal_quarantine")


def run_clean(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Clean tables of all four dumps (overwritten), plus the quarantine of invalid lines."""
    for table in DUMP_TABLES:
        lines = read_lines(spark, data_dir, table)
        write_table(clean.read_clean(lines, SPECS[table]), f"{output_dir}/clean/{table}")
    write_quarantine(ingest.quarantine_bad_lines(spark, data_dir), f"{output_dir}/quarantine")


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """The clean reading's rejected lines of all dumps, partitioned by table name."""
    return write_quarantine(ingest.quarantine_bad_lines(spark, data_dir), f"{output_dir}/quarantine")


def run_credit_edges(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """The credit edge table, partitioned by role."""
    return write_table(crew.credit_edges(spark, data_dir), f"{output_dir}/credit_edges", ["role"])


def run_merge_people(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """The merged people table, and the crew table with each merged id replaced by the one kept."""
    persons, credits = clean_table(spark, data_dir, PEOPLE), clean_table(spark, data_dir, CREW)
    same = materialize(people.same_people(persons))
    write_table(people.merged_people(persons, credits, same), f"{output_dir}/merged_people")
    write_table(people.repointed_crew(credits, same), f"{output_dir}/merged_crew")


def run_catalog_documents(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """One JSON document per title, plus the quarantine of invalid lines of all dumps."""
    people.catalog_documents(spark, data_dir, f"{output_dir}/documents")
    write_quarantine(ingest.quarantine_bad_lines(spark, data_dir), f"{output_dir}/quarantine")


def run_merge_daily_ratings(spark: SparkSession, data_dir: str, table_dir: str,
                            quarantine_dir: str, until=None) -> None:
    """Upsert base and daily ratings into ``table_dir`` and quarantine unusable daily rows.

    Each run adds its rows; ``read_current_ratings`` gives the table's current state.
    """
    daily = read_daily(spark, data_dir)
    dl.daily_rejects(daily).write.mode("overwrite").parquet(quarantine_dir)
    base = clean_table(spark, data_dir, RATINGS).select(
        "title_id", F.lit(None).cast("date").alias("dump_day"), F.current_timestamp().alias("loaded_at"),
        F.lit(None).cast("string").alias("line"), "average_rating", "num_votes")
    write_winners(base.unionByName(dl.latest_rows(daily, until)), table_dir, str(time.time_ns()))


def run_merge_daily_ratings_under(spark: SparkSession, data_dir: str, output_dir: str, until=None) -> None:
    """``run_merge_daily_ratings`` with the table and its quarantine in one output folder."""
    run_merge_daily_ratings(spark, data_dir, f"{output_dir}/current_ratings", f"{output_dir}/quarantine_daily", until)


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """``title_id, average_rating, num_votes, as_of``: the daily row of the latest dump day, loaded
    last; for titles without any, the base rating of the latest run."""
    return read_winners(spark, table_dir, ["title_id"], ["dump_day", "loaded_at", "line"]).select(
        "title_id", "average_rating", "num_votes", F.col("dump_day").alias("as_of"))


def run_export_titles_partitioned(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Clean titles partitioned by type and decade, plus the quarantine of invalid title lines."""
    export.export_titles_partitioned(spark, data_dir, f"{output_dir}/titles")
    write_quarantine(ingest.quarantine_bad_lines(spark, data_dir).where(F.col("table_name") == "title_basics"),
                     f"{output_dir}/quarantine")
