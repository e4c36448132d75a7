"""Tests for models fitted on full tables and evaluated by accuracy on held-out images."""

import inspect
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pixelweir.jobs.learning import score, train
from pixelweir.ml.classes import TooFewLabelsError
from pixelweir.ml.forest import Forest
from pixelweir.ml.nearest_mean import NearestMean
from pixelweir.ml.stages import fit_images, predict
from pixelweir.ml.svm import CalibratedSvm, Svm
from pixelweir.plans.features import channel_moments
from pixelweir.sinks.tables import read_output
from tests.pictures import flatten_image, make_noise_image


@dataclass
class MaxLabelClassifier:
    """Combined estimator and model that predicts the largest training label without using Spark ML."""

    label: int = 0

    def fit(self, df):
        return MaxLabelClassifier(df.agg(F.max("label")).first()[0])

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.label))

    def save(self, path: str) -> None:
        Path(path).mkdir(parents=True)
        Path(path, "label.txt").write_text(str(self.label))

    @classmethod
    def load(cls, path: str):
        return cls(int(Path(path, "label.txt").read_text()))


def make_tinted_image_df(spark, seeds: range, labels: tuple[int, ...] = (0, 1, 2)):
    """Build a DataFrame of noise images, each darkened in the channel indexed by its label."""
    rows = [
        (
            3 * seed + label,
            label,
            flatten_image(
                make_noise_image(seed)
                // [4 if channel == label else 1 for channel in range(3)]
            ),
        )
        for seed in seeds
        for label in labels
    ]
    return spark.createDataFrame(
        rows, "record_id bigint, label int, image array<smallint>"
    )


def validate_and_index_trials(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    """Validate each trial's metrics against its counts and return one row per trial, keyed by ``key_columns``."""
    rows_by_trial = {}
    for row in rows:
        rows_by_trial.setdefault(
            tuple(row[column] for column in key_columns), []
        ).append(row)
    for trial_rows in rows_by_trial.values():
        observed_class_rows = [
            row for row in trial_rows if row["n_actual"] + row["n_predicted"]
        ]
        n_rows = sum(row["n_actual"] for row in trial_rows)
        f1_values = [
            2 * row["n_hits"] / (row["n_actual"] + row["n_predicted"])
            for row in observed_class_rows
        ]
        assert sum(row["n_predicted"] for row in trial_rows) == n_rows
        assert trial_rows[0]["accuracy"] == pytest.approx(
            sum(row["n_hits"] for row in trial_rows) / n_rows
        )
        assert trial_rows[0]["macro_f1"] == pytest.approx(
            sum(f1_values) / len(observed_class_rows)
        )
    return {key: trial_rows[0] for key, trial_rows in rows_by_trial.items()}


@pytest.mark.parametrize(
    "make_learner",
    [
        lambda: Forest(n_trees=10),
        Svm,
        CalibratedSvm,
        NearestMean,
        lambda: LogisticRegression(maxIter=5),
    ],
)
def test_custom_extractor_is_saved_with_any_learner(spark, tmp_path, make_learner):
    save_path = str(tmp_path / "m[1]{a,b}")
    train(
        make_tinted_image_df(spark, range(6)),
        make_learner(),
        save_path,
        str(tmp_path / "train"),
        channel_moments,
    )
    score(make_tinted_image_df(spark, range(6, 9)), save_path, str(tmp_path / "test"))
    assert read_output(spark, str(tmp_path / "train"), "metrics").first().n_rows == 18
    assert read_output(spark, str(tmp_path / "test"), "metrics").first().accuracy == 1
    assert read_output(spark, str(tmp_path / "test"), "predictions").count() == 9


def test_train_and_score_support_plain_python_model(spark, tmp_path):
    train(
        make_tinted_image_df(spark, range(2)),
        MaxLabelClassifier(),
        f"{tmp_path}/model",
        f"{tmp_path}/train",
    )
    predictions_df, _ = score(
        make_tinted_image_df(spark, range(2, 3)),
        f"{tmp_path}/model",
        f"{tmp_path}/test",
    )
    assert [row.prediction for row in predictions_df.collect()] == [2, 2, 2]


def test_non_importable_extractor_can_be_fitted_but_not_saved(spark, tmp_path):
    def compute_channel_means(image):
        return image.mean(axis=(0, 1))

    images_df = make_tinted_image_df(spark, range(3))
    assert (
        predict(fit_images(images_df, NearestMean(), compute_channel_means), images_df)
        .filter("label != prediction")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="importable"):
        train(
            images_df,
            NearestMean(),
            str(tmp_path / "model"),
            str(tmp_path),
            compute_channel_means,
        )


def test_single_class_is_accepted_by_forest_but_rejected_by_svm(spark):
    images_df = make_tinted_image_df(spark, range(3), labels=(2,))
    assert {
        row.prediction
        for row in predict(fit_images(images_df, Forest()), images_df).collect()
    } == {2}
    with pytest.raises(TooFewLabelsError):
        fit_images(images_df, Svm())


@pytest.mark.parametrize(
    "learner",
    [Forest(), Svm(), Svm(kernel="poly"), Svm(kernel="linear"), CalibratedSvm()],
)
def test_predicts_majority_class_for_identical_images(spark, learner):
    black_image = F.array_repeat(F.lit(0).cast("smallint"), 3072).alias("image")
    images_df = spark.range(12).select(
        "id", (F.col("id") > 2).cast("int").alias("label"), black_image
    )
    assert {
        row.prediction
        for row in predict(fit_images(images_df, learner), images_df).collect()
    } == {1}


def test_forest_fits_identical_sparse_vectors(spark):
    black_image = F.array_repeat(F.lit(0).cast("smallint"), 3072).alias("image")
    images_df = spark.range(12).select(
        "id", (F.col("id") > 2).cast("int").alias("label"), black_image
    )
    assert {
        row.prediction
        for row in predict(fit_images(images_df, Forest(), "lbp"), images_df).collect()
    } == {1}


def make_small_vector_df(spark, n_rows: int):
    features = array_to_vector(
        F.expr("array(double(id % 7), double(id % 2), 0d)")
    ).alias("features")
    return spark.range(n_rows).select(features, F.expr("int(id % 2) as label"))


def test_forest_hyperparameters_are_independent_of_row_count(spark):
    for n_rows in (500, 60_000):
        forest = (
            Forest(n_trees=2, max_depth=None)
            .fit(make_small_vector_df(spark, n_rows))
            .stages[1]
        )
        assert (
            forest.getMinInstancesPerNode(),
            forest.getMaxBins(),
            forest.getMaxDepth(),
        ) == (1, 16, 30)
        assert forest.numFeatures == 2
