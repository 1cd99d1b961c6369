import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents; a column that operators also use tests clashes."""
    def make(texts):
        return spark.createDataFrame(
            [(i, text, "x") for i, text in enumerate(texts)],
            "doc_id long, text string, length string")

    return make
