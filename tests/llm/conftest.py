import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_documents(spark):
    return corpus.documents(spark, corpus.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.documents(spark, [])
