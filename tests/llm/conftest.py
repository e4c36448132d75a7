import pytest

from pixelweir.session import overriding
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward") / "documents")
    spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA).coalesce(
        2
    ).write.parquet(path)
    return with_clashing_columns(spark.read.parquet(path))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so Spark uses the same join strategies as on large tables."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
