"""A multiclass kernel support vector classifier, which Spark ML does not provide."""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import INT_ARRAY, VECTOR, map_rows
from pixelweir.ml.classes import ClassMoments, compute_class_moments, encode_class_index
from pixelweir.ml.hinge import INITIAL_ROWS_PER_CLASS, fit_pairs
from pixelweir.ml.kernels import (
    KERNELS,
    Kernel,
    compute_nystroem_basis,
    sample_landmarks,
)
from pixelweir.ml.stages import Stage, create_stage_param
from pixelweir.options import SEED, require_choice, require_positive
from pixelweir.session import cached

GAMMA_MODES = ("scale", "auto")

# Calibration makes dozens of passes over narrow rows, so task overhead would dominate with small partitions.
_CALIBRATION_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Svm:
    """A one-vs-one SVM that fits a binary classifier per class pair and predicts by voting.

    Non-linear kernels use a Nystroem approximation with ``n_landmarks`` training vectors. Training uses all rows,
    but model size and prediction cost do not grow with the row count.
    ``gamma`` is a number, 'auto' (1 / n_features) or 'scale' (1 / (n_features * variance of all values)).
    The solver starts from a seeded sample of about ``start_rows`` rows per class, which only affects speed. Model
    size is quadratic in the number of classes.
    """

    c: float = 1.0
    kernel: str = "rbf"
    degree: int = 3
    gamma: str | float = "scale"
    seed: int = SEED
    n_landmarks: int = 512
    start_rows: int = INITIAL_ROWS_PER_CLASS

    def __post_init__(self):
        require_positive("c", self.c)
        require_positive("n_landmarks", self.n_landmarks)
        require_positive("start_rows", self.start_rows)
        require_choice("kernel", self.kernel, KERNELS)
        if isinstance(self.gamma, str):
            require_choice("gamma", self.gamma, GAMMA_MODES)
        else:
            require_positive("gamma", self.gamma)

    def fit(self, df: DataFrame) -> "SvmModel":
        moments = compute_class_moments(df, at_least=2)
        features_df = df.select("label", vector_to_array("features").alias("features"))
        kernel = Kernel(self.kernel, self._gamma_for(moments), self.degree)
        solve = partial(
            fit_pairs,
            features_df,
            moments.counts,
            self.c,
            start_rows=self.start_rows,
            seed=self.seed,
        )
        if self.kernel == "linear":
            landmarks = np.empty(0)
            solutions = solve()
            weights = solutions[:, :-1]
        else:
            landmarks = sample_landmarks(
                features_df, self.n_landmarks, moments.n_rows, self.seed
            )
            basis = compute_nystroem_basis(kernel, landmarks)
            solutions = solve(lambda x: kernel.between(x, landmarks) @ basis)
            weights = solutions[:, :-1] @ basis.T
        return SvmModel(
            labels=moments.labels,
            kernel=asdict(kernel),
            landmarks=landmarks.tolist(),
            weights=weights.tolist(),
            intercepts=solutions[:, -1].tolist(),
        )

    def _gamma_for(self, moments: ClassMoments) -> float:
        if self.gamma == "scale":
            return 1 / (moments.n_features * moments.pooled_variance or 1)
        return 1 / moments.n_features if self.gamma == "auto" else self.gamma


class SvmModel(Stage):
    """Adds a ``prediction`` column by one-vs-one voting. Ties resolve to the smallest label."""

    labels = create_stage_param("labels", "the training labels in ascending order")
    kernel = create_stage_param("kernel", "name, gamma and degree of the kernel")
    landmarks = create_stage_param(
        "landmarks",
        "the vectors that rows are compared with; none for the linear kernel",
    )
    weights = create_stage_param(
        "weights", "for each pair of labels, a weight per landmark or per feature"
    )
    intercepts = create_stage_param(
        "intercepts", "the intercept of each pair of labels"
    )

    def margin_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to margins, with one column per label pair."""
        kernel = Kernel(**self.getOrDefault(self.kernel))
        landmarks, weights, intercepts = (
            np.array(self.getOrDefault(param))
            for param in (self.landmarks, self.weights, self.intercepts)
        )
        return (
            lambda x: (kernel.between(x, landmarks) if landmarks.size else x)
            @ weights.T
            + intercepts
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        labels = np.int32(self.getOrDefault(self.labels))
        margin_fn = self.margin_function()
        pos_class, neg_class = np.triu_indices(len(labels), 1)

        def predict_labels(chunk: np.ndarray) -> np.ndarray:
            winners = (
                np.where(margin_fn(chunk) > 0, pos_class, neg_class)
                + len(labels) * np.arange(len(chunk))[:, None]
            )
            votes = np.bincount(
                winners.ravel(), minlength=len(chunk) * len(labels)
            ).reshape(len(chunk), -1)
            return labels[votes.argmax(axis=1, keepdims=True)]

        return df.withColumn(
            "prediction",
            map_rows(
                "svm_vote", predict_labels, vector_to_array("features"), INT_ARRAY
            )[0],
        )


@dataclass(frozen=True)
class CalibratedSvm:
    """An ``Svm`` whose model also adds ``probabilities``, a map from each training label to its probability.

    Uses multiclass Platt scaling: a multinomial logistic regression on the pairwise margins.
    As is usual with Platt scaling, the most probable class can differ from the class predicted by voting.
    """

    svm: Svm = Svm()

    def fit(self, df: DataFrame) -> "CalibratedSvmModel":
        model = self.svm.fit(df)
        margins = map_rows(
            "svm_margins", model.margin_function(), vector_to_array("features"), VECTOR
        )
        class_idx = encode_class_index(model.getOrDefault(model.labels))
        n_rows = df.count()
        n_partitions = math.ceil(n_rows / _CALIBRATION_ROWS_PER_TASK)
        with cached(
            df.select(margins.alias("features"), class_idx).repartition(n_partitions)
        ) as margins_df:
            # Regularization keeps the log-odds finite when the training data is perfectly separable.
            regression = LogisticRegression(
                labelCol="class_no", family="multinomial", regParam=1 / n_rows, tol=1e-4
            ).fit(margins_df)
        return CalibratedSvmModel(
            **model.param_values(),
            slopes=regression.coefficientMatrix.toArray().tolist(),
            offsets=regression.interceptVector.toArray().tolist(),
        )


class CalibratedSvmModel(SvmModel):
    slopes = create_stage_param(
        "slopes", "for each label, the log-odds per unit of each pair's margin"
    )
    offsets = create_stage_param(
        "offsets", "the log-odds of each label at zero margins"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        margin_fn = self.margin_function()
        slopes = np.array(self.getOrDefault(self.slopes))
        offsets = np.array(self.getOrDefault(self.offsets))

        def predict_probabilities(chunk: np.ndarray) -> np.ndarray:
            log_odds = margin_fn(chunk) @ slopes.T + offsets
            odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
            return odds / odds.sum(axis=1, keepdims=True)

        values = map_rows(
            "svm_probabilities", predict_probabilities, vector_to_array("features")
        )
        probabilities = F.map_from_arrays(F.lit(self.getOrDefault(self.labels)), values)
        return super()._transform(df).withColumn("probabilities", probabilities)
