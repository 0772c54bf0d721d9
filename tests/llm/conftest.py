import pytest

from sparkelt.llm.common import stored


@pytest.fixture
def table(spark):
    """Builds a small stored table from rows that the test makes up."""

    def build(rows, schema):
        return stored(spark.createDataFrame(rows, schema), "rows")

    return build
