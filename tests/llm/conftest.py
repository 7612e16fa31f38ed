import pytest
from pyspark.sql import types as T

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs; the schema can get more columns."""
    def make(rows, more=""):
        schema = T._parse_datatype_string(DOC + more)
        extra = [None] * (len(schema) - 5)
        return spark.createDataFrame([(i, t, "en", "site", len(t or ""), *extra) for i, t in rows], schema)
    return make
