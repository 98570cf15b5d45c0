import pytest

from faregrid.llm.queries import reach_workers


@pytest.fixture(autouse=True)
def workers(spark):
    reach_workers(spark)
