"""Ingest jobs: dump lines into typed tables, by the literal and by the clean reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.lines import line_kind
from reelrank.operators import clean, coded
from reelrank.schemas import CREW, DUMP_TABLES, PEOPLE, RATINGS, SPECS, TITLES
from reelrank.sources.dumps import read_lines


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump: how many lines are data, header and blank lines (repeats count each time)."""
    tagged = union_all([
        read_lines(spark, data_dir, t).select(F.lit(t).alias("table_name"),
                                              line_kind(F.col("line")).alias("kind"))
        for t in DUMP_TABLES])
    return tagged.groupBy("table_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"))


def data_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The data lines of one dump, byte for byte."""
    from reelrank.functions.lines import is_data

    return read_lines(spark, data_dir, table).where(is_data(F.col("line")))


def _ingest(spark, data_dir, table, strict=False):
    return coded.read_coded(read_lines(spark, data_dir, table), SPECS[table], strict)


def ingest_titles(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Literal nine-column titles table, one row per accepted line."""
    return _ingest(spark, data_dir, TITLES, strict)


def ingest_ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Literal ratings table; ``strict`` fails naming a rejected line, as the original job does."""
    return _ingest(spark, data_dir, RATINGS, strict)


def ingest_crew(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Literal crew table: each credit field kept as one id text."""
    return _ingest(spark, data_dir, CREW, strict)


def ingest_people(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Literal six-column people table."""
    return _ingest(spark, data_dir, PEOPLE, strict)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_name, line, reason`` for every line the literal reading rejects, all dumps."""
    return union_all([coded.coded_rejects(read_lines(spark, data_dir, t), SPECS[t])
                      for t in DUMP_TABLES])


def _clean(spark, data_dir, table):
    return clean.read_clean(read_lines(spark, data_dir, table), SPECS[table])


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean titles: one row per valid id, lists split, missing values NULL."""
    return _clean(spark, data_dir, TITLES)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings: one row per valid title id."""
    return _clean(spark, data_dir, RATINGS)


def clean_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean crew: directors and writers as id lists in credit order."""
    return _clean(spark, data_dir, CREW)


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean people: professions and known-for titles as lists."""
    return _clean(spark, data_dir, PEOPLE)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line occurrence the clean reading rejects, with the first failing check."""
    return union_all([clean.clean_rejects(read_lines(spark, data_dir, t), SPECS[t])
                      for t in DUMP_TABLES])
