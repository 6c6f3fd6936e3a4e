import pytest

SCHEMA = "doc_id bigint, text string, source string, label string"


@pytest.fixture()
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source)
    rows, with one more column whose name an operator might use itself."""
    def make(*rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows], SCHEMA).withColumnRenamed("label", "kept")
    return make
