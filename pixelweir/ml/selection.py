"""Model selection by name or by performance on held-out data."""

from collections.abc import Iterable
from dataclasses import fields
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.ml.classes import count_rows_by_label
from pixelweir.ml.forest import Forest
from pixelweir.ml.stages import Learner, predict
from pixelweir.ml.svm import CalibratedSvm, Svm
from pixelweir.operators.metrics import confusion, summarize
from pixelweir.options import MODEL_KINDS, require_choice
from pixelweir.session import map_concurrently
from pixelweir.sinks.tables import IncrementalTable

_CONFUSION_SCHEMA = "trial_no int, label int, prediction int, n_pairs bigint"


class Trial(NamedTuple):
    """A learner, the ``settings`` that identify it in a report, and its training and held-out feature vectors."""

    settings: dict[str, object]
    learner: Learner
    training: DataFrame
    held_out: DataFrame


def create_learner(model_kind: str, **settings) -> Learner:
    """Create a random forest ('rf') or support vector classifier ('svm'). Omitted settings keep their defaults.

    Valid settings are the fields of ``Forest`` or ``Svm``. With ``probabilities=True`` an SVM also outputs probabilities.
    """
    require_choice("model", model_kind, MODEL_KINDS)
    if model_kind == "svm" and settings.pop("probabilities", False):
        return CalibratedSvm(create_learner("svm", **settings))
    learner_type = Forest if model_kind == "rf" else Svm
    for name in settings:
        require_choice(
            "model setting", name, [field.name for field in fields(learner_type)]
        )
    return learner_type(**settings)


def compare_trials(trials: Iterable[Trial], out_dir: str) -> DataFrame:
    """Fit all trials concurrently and return one row per trial and label, with the trial's metrics repeated on each.

    Each trial writes its counts to the ``confusion`` table, so its model can be released right after scoring.
    ``is_best`` marks the most accurate trial, with ties going to the earliest. All trials must share the same
    training labels (at least two). Every label is listed, even if it never occurs as an actual or predicted label.
    """
    trials = list(trials)
    spark = trials[0].training.sparkSession
    labels = list(count_rows_by_label(trials[0].training, at_least=2))
    confusion_table = IncrementalTable(spark, f"{out_dir}/confusion", _CONFUSION_SCHEMA)

    def run_trial(trial_no: int) -> None:
        _, learner, train_df, validation_df = trials[trial_no]
        predictions_df = predict(learner.fit(train_df), validation_df)
        confusion_table.write(
            confusion(predictions_df).withColumn("trial_no", F.lit(trial_no)), trial_no
        )

    map_concurrently(spark, run_trial, range(len(trials)))
    trial_labels_df = spark.range(len(trials), numPartitions=1).withColumn(
        "label", F.explode(F.lit(labels))
    )
    zero_counts_df = trial_labels_df.selectExpr(
        "int(id) as trial_no", "label", "label as prediction", "0L as n_pairs"
    )
    summary_df = summarize(
        confusion_table.read().unionByName(zero_counts_df),
        ["trial_no"],
        keep_classes=True,
    )
    best_trial_no = summary_df.selectExpr(
        "min_by(trial_no, struct(-accuracy, trial_no))"
    ).scalar()
    setting_columns = (
        F.get(F.lit([trial.settings[name] for trial in trials]), "trial_no").alias(name)
        for name in trials[0].settings
    )
    is_best = (F.col("trial_no") == best_trial_no).alias("is_best")
    return summary_df.select(
        *setting_columns, F.inline("classes"), "accuracy", "macro_f1", is_best
    )
