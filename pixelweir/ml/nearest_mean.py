"""Nearest-centroid baseline classifier, and an example of plugging a custom model into the jobs."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import map_rows
from pixelweir.ml.classes import compute_class_moments
from pixelweir.ml.stages import Stage, create_stage_param


class NearestMean:
    """Learns the mean feature vector of each label."""

    def fit(self, df: DataFrame) -> "NearestMeanModel":
        moments = compute_class_moments(df, at_least=1)
        return NearestMeanModel(labels=moments.labels, means=moments.means.tolist())


class NearestMeanModel(Stage):
    """Adds ``prediction``, the label with the nearest mean, and its ``distance``. Ties go to the smallest label."""

    labels = create_stage_param("labels", "the training labels in ascending order")
    means = create_stage_param("means", "the mean feature vector of each label")

    def _transform(self, df: DataFrame) -> DataFrame:
        means = np.array(self.getOrDefault(self.means))

        def compute_distances(chunk: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.linalg.norm(chunk - mean, axis=1) for mean in means]
            )

        distances = map_rows(
            "distances", compute_distances, vector_to_array("features")
        )
        labels = F.lit(self.getOrDefault(self.labels))
        nearest = F.array_min(
            F.arrays_zip(distances.alias("distance"), labels.alias("prediction"))
        )
        return df.withColumn("nearest", nearest).select(*df.columns, "nearest.*")
