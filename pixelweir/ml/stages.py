"""Pipeline components shared by all models: the feature extraction stage and the learner protocol."""

from collections.abc import Callable
from contextlib import suppress
from pkgutil import resolve_name
from typing import Any, Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import VECTOR
from pixelweir.functions.extractors import Extractor, extract, resolve_extractor
from pixelweir.operators.records import filter_labelled, with_features
from pixelweir.options import DEFAULT_EXTRACTOR
from pixelweir.session import cached


class Learner(Protocol):
    """An estimator that fits a model on the ``features`` (vector) and ``label`` columns.

    The model must implement ``transform(df)``, which adds a ``prediction`` column, ``save(path)``, and the class
    method ``load(path)``. All ``pyspark.ml`` classifiers and any ``Stage`` meet these requirements.
    """

    def fit(self, df: DataFrame, /) -> Transformer: ...


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that stores all state in params, so it is serialized as JSON and never pickled."""

    def __init__(self, **values):
        super().__init__()
        self._set(**values)

    def param_values(self) -> dict[str, Any]:
        return {param.name: value for param, value in self.extractParamMap().items()}


def create_stage_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class FeatureExtractor(Stage):
    """Adds a ``features`` vector column and drops rows without a valid ``image``."""

    extractor = create_stage_param(
        "extractor",
        "a built-in name with any settings, a function, or its 'module:name'",
    )

    def __init__(self, extractor: Extractor = DEFAULT_EXTRACTOR):
        resolve_extractor(extractor)
        super().__init__(extractor=extractor)

    def training_vectors(self, images_df: DataFrame) -> DataFrame:
        """Extract feature vectors from the labelled images and drop the ``image`` column."""
        return self.transform(filter_labelled(images_df)).drop("image")

    def _transform(self, images_df: DataFrame) -> DataFrame:
        return with_features(
            images_df, extract("image", self.getOrDefault(self.extractor), VECTOR)
        )


def build_image_model(extractor: FeatureExtractor, model: Transformer) -> PipelineModel:
    """Prepend the extractor to a fitted model to build a pipeline that accepts raw images."""
    return PipelineModel(
        [extractor, *(model.stages if isinstance(model, PipelineModel) else [model])]
    )


def fit_images(
    images_df: DataFrame, learner: Learner, extractor: Extractor = DEFAULT_EXTRACTOR
) -> PipelineModel:
    """Fit a raw-image pipeline on the labelled images, extracting their features only once."""
    stage = FeatureExtractor(extractor)
    with cached(stage.training_vectors(images_df)) as features_df:
        return build_image_model(stage, learner.fit(features_df))


def get_model_extractor(model: PipelineModel) -> Extractor:
    return model.stages[0].getOrDefault("extractor")


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply the model, drop ``image`` and ``features``, and cast ``prediction`` to an integer."""
    return (
        model.transform(df)
        .drop("image", "features")
        .withColumn("prediction", F.expr("int(prediction)"))
    )


def import_name(obj: Callable) -> str:
    """Return the 'module:name' path that another process can use to import a function or class."""
    with suppress(AttributeError, ImportError, ValueError):
        name = f"{obj.__module__}:{obj.__qualname__}"
        if resolve_name(name) is obj:
            return name
    raise ValueError(
        f"to be saved with a model, {obj!r} must be importable as 'module:name'"
    )
