import pytest


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Write small tables as Parquet: ``tables(documents=(rows, schema))`` returns the folder."""
    def make(**frames):
        folder = tmp_path_factory.mktemp("tables")
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return make


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
