"""Edge-case document fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame

from scorecellar.runtime import pin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Documents with nulls, duplicate rows and ids, empty and huge texts, and conflicting columns."""
    return pin(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return pin(create_documents_df(spark, []))
