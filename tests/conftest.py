import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelrank-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def dump_dir(spark, tmp_path):
    """Write small dump tables: ``make(table=[lines...])`` returns the folder."""
    def make(**tables):
        for table, lines in tables.items():
            if table == "ratings_daily":
                df = spark.createDataFrame(lines, "dump_day date, loaded_at timestamp, line string")
            else:
                df = spark.createDataFrame([(l,) for l in lines], "line string")
            df.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)
    return make
