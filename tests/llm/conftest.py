import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up.with_conflicting_columns(
        made_up.documents(spark, made_up.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.documents(spark, [])
