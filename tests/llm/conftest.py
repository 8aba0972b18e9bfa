from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with extra columns to test name collisions."""

    def create_documents(rows: Iterable[tuple]) -> DataFrame:
        extra_columns = [
            F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES
        ]
        return frame(DOCUMENT_SCHEMA, *rows).select("*", *extra_columns)

    return create_documents
