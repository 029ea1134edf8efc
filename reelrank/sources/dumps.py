"""Readers for catalog dumps.

A dump table is a DataFrame with one string column ``line``: one line of a tab-separated dump file
exactly as read.  Dumps come either as Parquet tables of lines (``<base>/<table>.parquet``) or as
folders of raw text files (plain or compressed; Spark decompresses by extension).  Both readers
keep every line byte for byte: no quote handling, no trimming and no header interpretation,
because the header may be repeated when a dump is split across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schemas import DAILY


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Parquet table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(base_dir, table))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_lines(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The lines of one dump: ``<base>/<table>.parquet`` (a ``line`` column) when present,
    otherwise the raw text files of the folder ``<base>/<table>``."""
    if _exists(spark, table_path(base_dir, table)):
        return read_table(spark, base_dir, table).select("line")
    return read_text_dump(spark, f"{base_dir.rstrip('/')}/{table}")


def read_text_dump(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder (or glob) of raw dump text files, as a ``line`` column.

    ``spark.read.text`` splits on line terminators only, so tabs, quotes and commas stay inside
    the line.  Files are split across tasks by ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rating dumps: ``dump_day DATE, loaded_at TIMESTAMP, line STRING``."""
    return read_table(spark, base_dir, DAILY).select("dump_day", "loaded_at", "line")
