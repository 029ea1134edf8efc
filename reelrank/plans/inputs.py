"""Typed inputs of the jobs, read from a folder of dump tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import clean, coded
from reelrank.schemas import SPECS
from reelrank.sources.dumps import read_lines


def coded_table(spark: SparkSession, data_dir: str, table: str, strict: bool = False) -> DataFrame:
    """Accepted rows of the literal reading of one dump."""
    return coded.read_coded(read_lines(spark, data_dir, table), SPECS[table], strict)


def clean_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validated, deduplicated rows of one dump."""
    return clean.read_clean(read_lines(spark, data_dir, table), SPECS[table])


def clean_table_for_keys(spark: SparkSession, data_dir: str, table: str, keys: DataFrame,
                         key_col: str) -> DataFrame:
    """Clean rows of one dump whose id occurs in ``keys[key_col]``, filtered before deduplication."""
    return clean.read_clean(read_lines(spark, data_dir, table), SPECS[table], keys, key_col)


@dataclass(frozen=True)
class CleanCatalog:
    """The clean reading of a folder of dumps, whole or restricted to some ids."""

    spark: SparkSession
    data_dir: str

    def table(self, table: str) -> DataFrame:
        return clean_table(self.spark, self.data_dir, table)

    def for_keys(self, table: str, keys: DataFrame, key_col: str) -> DataFrame:
        return clean_table_for_keys(self.spark, self.data_dir, table, keys, key_col)
