import pytest

COLUMNS = "doc_id long, text string, lang string, a int, b int, key long"


@pytest.fixture()
def docs(spark):
    """Makes documents from (id, text) or (id, text, lang); the other columns have names that operators use inside."""

    def make(*rows):
        return spark.createDataFrame([(*row, None, None)[:3] + (1, 2, 3) for row in rows], COLUMNS)

    return make
