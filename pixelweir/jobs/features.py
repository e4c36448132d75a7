"""Persistent storage for extracted image features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.functions.extractors import FIXED_LENGTH_EXTRACTORS, extract_concatenated
from pixelweir.functions.pixels import get_invalid_image_reason
from pixelweir.operators.projection import with_columns_no_pushdown
from pixelweir.sinks.tables import UpsertTable

_RECORD_SCHEMA = (
    "record_id bigint, split string, label int, features array<double>, reason string"
)


class FeatureTable:
    """Feature table with one row per record, partitioned by split.

    Each row holds the concatenated feature vectors, or the ``reason`` the record was rejected on its latest load.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._records = UpsertTable(
            spark,
            f"{out_dir}/features",
            _RECORD_SCHEMA,
            ["record_id"],
            divided_by=["split"],
        )

    def load(
        self,
        records_df: DataFrame,
        extractors: tuple[str, ...] = FIXED_LENGTH_EXTRACTORS,
    ) -> None:
        """Extract features in one pass over the images and upsert by ``record_id``, replacing existing rows."""
        features_df = with_columns_no_pushdown(
            records_df, features=extract_concatenated("image", extractors)
        )
        self._records.write(
            features_df.withColumn(
                "reason",
                F.when(F.isnull("features"), get_invalid_image_reason("image")),
            )
        )

    def features(self) -> DataFrame:
        return self._records.read().filter("reason is null").drop("reason")

    def rejects(self) -> DataFrame:
        return (
            self._records.read()
            .filter("reason is not null")
            .select("record_id", "split", "reason")
        )
