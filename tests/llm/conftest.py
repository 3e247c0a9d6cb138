import pytest

from tests.llm.texts import SCHEMA, made_up_rows


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def texts():
    return {row[0]: row[1] or "" for row in made_up_rows()}
