"""Jobs that write tables for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import four_digit_year
from reelrank.plans.inputs import clean_table
from reelrank.schemas import TITLES
from reelrank.session import scratch_path
from reelrank.sinks.files import overwrite_partitions

TITLE_EXPORT_SCHEMA = (
    "title_id string, primary_title string, original_title string, is_adult string, "
    "start_year string, end_year string, runtime_minutes string, genres array<string>, "
    "title_type string, decade int")
EXPORT_COLUMNS = ("title_id", "title_type", "primary_title", "original_title", "is_adult",
                  "start_year", "end_year", "runtime_minutes", "genres", "decade")


def titles_with_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean titles plus ``decade``: the four-digit start year rounded down to a multiple of 10."""
    return clean_table(spark, data_dir, TITLES).withColumn(
        "decade", (F.floor(four_digit_year(F.col("start_year")) / 10) * 10).cast("int"))


def write_titles_partitioned(titles: DataFrame, path: str) -> str:
    """Write titles partitioned by type and decade, replacing only the partitions present.

    Rows are clustered by the partition keys first, so each task writes few files per partition;
    a large type and decade is spread over several tasks.
    """
    clustered = titles.hint("rebalance", F.col("title_type"), F.col("decade"))
    return overwrite_partitions(clustered, path, ["title_type", "decade"])


def read_titles_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the export back with its declared types (partition values are not re-inferred)."""
    return spark.read.schema(TITLE_EXPORT_SCHEMA).parquet(path).select(*EXPORT_COLUMNS)


def export_titles_partitioned(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Write clean titles partitioned by type and start decade and return the table read back.

    Without ``output_dir`` the table goes to a new folder under the session's checkpoint root.
    """
    path = output_dir or scratch_path(spark, "titles-by-type-decade")
    write_titles_partitioned(titles_with_decade(spark, data_dir), path)
    return read_titles_partitioned(spark, path)
