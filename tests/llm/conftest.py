import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a table of (doc_id, text) with a clashing extra column; texts are made up for the tests."""

    def make(rows):
        rows = [(i, t, "extra") for i, t in enumerate(rows)] if not rows or not isinstance(rows[0], tuple) else rows
        return spark.createDataFrame(rows, "doc_id long, text string, id string")

    return make
