"""Result schemas for queries that may not have enough data to fit a model."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelweir.ml.classes import TooFewLabelsError
from pixelweir.sinks.models import ModelNotFoundError
from pixelweir.sinks.tables import create_empty_table

Query = Callable[[SparkSession, str], DataFrame]

METRIC_COLUMNS = (
    "accuracy double, macro_precision double, macro_recall double, macro_f1 double"
)
COUNT_COLUMNS = "n_actual bigint, n_predicted bigint, n_hits bigint"


def model_result(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return the columns in ``schema``, as an empty DataFrame if no model is available."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(*StructType.fromDDL(schema).names)
            except (TooFewLabelsError, ModelNotFoundError):
                return create_empty_table(spark, schema)

        return wrapper

    return decorate
