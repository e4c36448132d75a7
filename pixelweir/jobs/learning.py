"""Batch training and scoring jobs. Both write the ``predictions`` and ``metrics`` tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.extractors import Extractor
from pixelweir.ml.stages import FeatureExtractor, Learner, build_image_model, predict
from pixelweir.operators.metrics import confusion, summarize
from pixelweir.options import DEFAULT_EXTRACTOR
from pixelweir.session import cached
from pixelweir.sinks.models import ModelStore
from pixelweir.sinks.tables import replace_table


class EvaluationResult(NamedTuple):
    """Predictions and a single row of metrics computed over the labelled records."""

    predictions: DataFrame
    metrics: DataFrame


def train(
    images_df: DataFrame,
    learner: Learner,
    model_path: str,
    out_dir: str,
    extractor: Extractor = DEFAULT_EXTRACTOR,
) -> EvaluationResult:
    """Fit on all labelled images, overwrite the model at ``model_path``, and evaluate it on the training data."""
    model_store = ModelStore(images_df.sparkSession, model_path)
    feature_stage = FeatureExtractor(extractor)
    with cached(feature_stage.training_vectors(images_df)) as train_df:
        model = learner.fit(train_df)
        model_store.save(build_image_model(feature_stage, model))
        return _write_results(predict(model, train_df), out_dir)


def score(images_df: DataFrame, model_path: str, out_dir: str) -> EvaluationResult:
    """Classify all valid images, labelled or not, with the model at ``model_path``."""
    model = ModelStore(images_df.sparkSession, model_path).load()
    return _write_results(predict(model, images_df), out_dir)


def _write_results(predictions_df: DataFrame, out_dir: str) -> EvaluationResult:
    saved_df = replace_table(predictions_df, out_dir, "predictions")
    metrics_df = summarize(confusion(saved_df.filter(F.col("label") >= 0)))
    return EvaluationResult(saved_df, replace_table(metrics_df, out_dir, "metrics"))
