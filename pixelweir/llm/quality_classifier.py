"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few text statistics. High-quality text clusters tightly, while low-quality
text deviates in many directions. Unlike a linear boundary, per-class covariances let one class enclose the other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import to_lists, to_matrix
from pixelweir.llm.batches import as_numpy, with_fields, with_text_fields
from pixelweir.llm.words import Words, segment_sums

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_TYPE_PATTERNS = {
    "with a symbol": r"[#*$%&|<>~^=\\{}]",
    "with a digit": r"\pN",
    "without a letter": r"^\PL+$",
    "in capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "ending a sentence": r"[.!?。]$",
    "ending a clause": r"[,;:]$",
    "short": r"^\pL{1,3}$",
}
N_STATISTICS = len(_WORD_TYPE_PATTERNS) + 7
# Pseudo-count added to the denominator of each word fraction, so very short texts do not produce extreme values.
_PRIOR_WORDS = 10
_MIN_VARIANCE = 1e-4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: three log-scaled lengths followed by variance-stabilised word fractions."""
    words = Words(texts)
    n_words = words.counts
    text_word_keys, frequencies = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_word_keys >> 32, frequencies)
    feature_counts = [
        *(words.matching(pattern) for pattern in _WORD_TYPE_PATTERNS.values()),
        max_frequencies,
        n_words - np.bincount(text_word_keys >> 32, minlength=len(texts)),
        segment_sums(
            (words.ids == np.roll(words.ids, -1)) & (words.remaining() > 1),
            words.offsets,
        ),
        words.in_repeated_windows(3),
    ]
    n_lines = as_numpy(pc.count_substring(texts, "\n").fill_null(0)) + 1
    lengths = [
        n_words,
        n_words / n_lines,
        words.total(pc.utf8_length(words.vocabulary)) / np.maximum(n_words, 1),
    ]
    return np.concatenate(
        [
            np.log1p(lengths),
            np.arcsin(np.sqrt(np.divide(feature_counts, n_words + _PRIOR_WORDS))),
        ]
    ).T


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace a ``statistics`` column computed from the full ``text``. Null text is treated as empty."""

    def compute_statistics(texts: pa.Array) -> dict:
        return {"statistics": to_lists(compute_text_statistics(texts))}

    return with_text_fields(
        docs, "text", compute_statistics, "statistics array<double>"
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters per class (0 bad, 1 good): the mean, the covariance's inverse Cholesky factor, and a constant.

    The constant is the log prior minus half the log determinant, so scoring takes one matrix product per class.
    """

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row from ``compute_text_statistics``."""
        log_joint_bad, log_joint_good = (
            constant
            - 0.5 * np.square((statistics - mean) @ inverse_factor.T).sum(axis=1)
            for mean, inverse_factor, constant in zip(
                self.means, self.inverse_factors, self.constants
            )
        )
        return np.exp(-np.logaddexp(0, log_joint_bad - log_joint_good))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add or replace a non-null ``score`` column in [0, 1] and drop ``statistics``."""

        @F.arrow_udf("double")
        def predict_quality(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(statistics)))

        return with_fields(
            features_df,
            F.struct(predict_quality("statistics").alias("score")),
            ["score"],
        ).drop("statistics")

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, without changing columns or shuffling."""

        def predict_quality(texts: pa.Array) -> dict:
            return {"score": self.probabilities(compute_text_statistics(texts))}

        scored = with_text_fields(
            docs.select(F.struct("*").alias("row")),
            "row.text",
            predict_quality,
            "score double",
        )
        return scored.filter(F.col("score") >= min_score).select("row.*")


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all rows (``doc_id``, ``statistics``) that have a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, and then with the overall variances by
    ``shrinkage``. Only sums of products are collected to the driver, regardless of the row count.

    Null ids and other label values are ignored, and duplicate rows each count. If either class has no rows, the model
    scores every text with the smoothed fraction of good rows, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality in (0, 1)")
        .distinct()
    )
    # Prepend a constant 1 so the sums of products include the count, the feature sums and the second moments.
    examples = features_df.selectExpr(
        "doc_id", "array_prepend(statistics, 1d) as terms"
    ).join(valid_labels, "doc_id")
    by_term = examples.select("*", F.posexplode("terms").alias("row", "term")).groupBy(
        "quality", "row"
    )
    sum_exprs = (
        F.expr(f"sum(term * terms[{column}])") for column in range(N_STATISTICS + 1)
    )
    gram_matrices = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for quality, row, *totals in by_term.agg(*sum_exprs).collect():
        gram_matrices[quality, row] = totals
    return _fit_discriminant(gram_matrices, pooling, shrinkage)


def _fit_discriminant(
    gram_matrices: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = gram_matrices[:, 0, 0]
    sums = gram_matrices[:, 0, 1:]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            np.zeros_like(sums), np.zeros_like(gram_matrices[:, 1:, 1:]), log_priors
        )
    means = sums / counts[:, None]
    scatter_matrices = gram_matrices[:, 1:, 1:] - sums[:, :, None] * means[:, None, :]
    weights = (1 - pooling) * counts + pooling * counts.sum()
    covariances = (
        (1 - pooling) * scatter_matrices + pooling * scatter_matrices.sum(axis=0)
    ) / weights[:, None, None]
    overall_moments = gram_matrices.sum(axis=0) / counts.sum()
    variances = np.diag(overall_moments)[1:] - overall_moments[0, 1:] ** 2
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * covariances + np.diag(shrinkage * variances + _MIN_VARIANCE)
    )
    half_log_determinants = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
        axis=1
    )
    return QualityModel(
        means, np.linalg.inv(cholesky_factors), log_priors - half_log_determinants
    )
