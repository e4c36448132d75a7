"""Per-class statistics and label encoding that estimators need before training."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TooFewLabelsError(ValueError):
    """Raised when the training data has fewer classes than the estimator requires."""


class ClassMoments(NamedTuple):
    """Row counts and per-feature means and variances for each label, in ascending label order."""

    counts: dict[int, int]
    means: np.ndarray
    variances: np.ndarray

    @property
    def labels(self) -> list[int]:
        return list(self.counts)

    @property
    def n_rows(self) -> int:
        return sum(self.counts.values())

    @property
    def n_features(self) -> int:
        return self.means.shape[1]

    @property
    def constant_features(self) -> list[int]:
        """The indices of features that have the same value in every row."""
        return np.flatnonzero(
            self.variances.max(axis=0) + np.ptp(self.means, axis=0) == 0
        ).tolist()

    @property
    def pooled_variance(self) -> float:
        """The overall variance of the values across all rows and features."""
        class_priors = np.divide(list(self.counts.values()), self.n_rows)
        squared_deviations = np.square(self.means - np.mean(class_priors @ self.means))
        return float(np.mean(class_priors @ (self.variances + squared_deviations)))


def compute_class_moments(df: DataFrame, at_least: int) -> ClassMoments:
    """Compute the moments of the ``features`` vector per ``label`` in one pass, shuffling only partial aggregates."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("features"))
    stats_by_label = _aggregate_by_label(df, summary, at_least)
    return ClassMoments(
        counts={label: count for label, (count, _, _) in stats_by_label.items()},
        means=np.array([mean.toArray() for _, mean, _ in stats_by_label.values()]),
        variances=np.array(
            [
                variance.toArray() * (count - 1) / count
                for count, _, variance in stats_by_label.values()
            ]
        ),
    )


def count_rows_by_label(df: DataFrame, at_least: int) -> dict[int, int]:
    """Return the row count for each label, in ascending label order."""
    return _aggregate_by_label(df, F.count("*"), at_least)


def encode_class_index(labels: list[int]) -> Column:
    """Return ``class_no``, the index of ``label`` in ``labels``. Spark ML requires contiguous class indices."""
    class_index = (F.array_position(F.lit(labels), F.col("label")) - 1).cast("double")
    return class_index.alias(
        "class_no",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}},
    )


def _aggregate_by_label(df: DataFrame, agg_expr: Column, at_least: int) -> dict:
    stats_by_label = dict(
        sorted(df.groupBy("label").agg(agg_expr).collect(), key=lambda row: row.label)
    )
    if len(stats_by_label) < at_least:
        raise TooFewLabelsError(
            f"the training rows hold {len(stats_by_label)} labels; the model needs {at_least}"
        )
    return stats_by_label
