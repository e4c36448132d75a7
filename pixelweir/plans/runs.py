"""Queries on run history: options, saved models and logged predictions.

Replayed label/prediction pairs are deduplicated, and pairs missing either value are excluded from all metrics. A
macro metric is the unweighted mean over the classes that occur as a label or a prediction; undefined scores count
as 0.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelweir.operators import metrics, runs
from pixelweir.operators.classes import number_classes
from pixelweir.sinks.reports import write_text_reports
from pixelweir.sinks.tables import replace_table
from pixelweir.sources.tables import read_table
from pixelweir.storage import create_workspace
from pixelweir.streaming import monitoring
from pixelweir.streaming.backfill import backfill

_RUN_KEYS = ["run_id"]
_BATCH = ["run_id", "batch_no"]


def validate_run_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing or invalid options of each submitted run."""
    return runs.find_option_problems(_read_job_runs(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label/prediction combination per run, along with its share of the label's total."""
    label_total = F.sum("n_pairs").over(Window.partitionBy("run_id", "label"))
    return _load_confusion_counts(spark, data_dir, _RUN_KEYS).withColumn(
        "label_share", F.col("n_pairs") / label_total
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class in each run."""
    return metrics.build_class_report(
        _load_confusion_counts(spark, data_dir, _RUN_KEYS), _RUN_KEYS
    )


def per_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, accuracy and macro metrics of each individual batch."""
    return metrics.summarize(_load_confusion_counts(spark, data_dir, _BATCH), _BATCH)


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative metrics after every batch."""
    return metrics.compute_running_summary(
        _load_confusion_counts(spark, data_dir, _BATCH), _RUN_KEYS, "batch_no"
    )


def final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics over all its pairs, and also write them as text, one line per run."""
    out_dir = create_workspace(spark, "final-reports")
    summary = metrics.compute_final_summary(
        _load_confusion_counts(spark, data_dir, _BATCH), _RUN_KEYS, "batch_no"
    )
    final_reports = replace_table(summary.drop("classes"), out_dir, "final")
    write_text_reports(final_reports, out_dir, key="run_id")
    return final_reports


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model kinds and extractors by the final metrics of their test runs."""
    return runs.build_leaderboard(
        _read_prediction_log(spark, data_dir), _read_job_runs(spark, data_dir)
    )


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose model predicted only one class, as happens after a single-class final training batch.

    ``majority_accuracy`` is the baseline accuracy of always predicting the run's most frequent label.
    """
    return runs.find_single_prediction_runs(_read_prediction_log(spark, data_dir))


def accuracy_by_class_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy by class name, which is correct even when splits index classes differently.

    ``n_unnamed`` counts the pairs whose label or prediction has no class folder. They are scored as incorrect.
    """
    classes = number_classes(read_table(spark, data_dir, "class_folders"))
    return runs.compute_accuracy_by_name(
        _read_prediction_log(spark, data_dir), _read_job_runs(spark, data_dir), classes
    )


def batch_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of per-batch accuracy for each model kind.

    Batches are weighted equally. The values are approximated with a sketch and have a rank error of at most 0.01%.
    """
    return runs.compute_accuracy_quantiles(
        _read_prediction_log(spark, data_dir), _read_job_runs(spark, data_dir)
    )


def loaded_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the training run and batch that produced the model loaded by each predict run.

    Every save overwrites its path, so this is the latest save at or before the run's start, with ties broken by
    the highest save id. The columns are null if there was no such save.
    """
    return runs.find_loaded_models(
        _read_job_runs(spark, data_dir), read_table(spark, data_dir, "model_saves")
    )


def idle_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's metrics and missed pairs as if it had stopped at its third empty interval.

    Empty intervals are counted from the start of the run and the count never resets, so a slow sender can end a
    run before its first batch. Such a run has null metrics. The log is read as a stream.
    """
    return _write_idle_reports(spark, data_dir, consecutive=False)


def idle_stop_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's metrics as if it had stopped only after three consecutive empty intervals.

    Counting begins after the run's first batch, so neither a slow start nor short stalls end the run. The log is
    read as a stream.
    """
    return _write_idle_reports(spark, data_dir, consecutive=True)


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log to maintain confusion counts per run instead of lists of all pairs."""
    job = monitoring.RunConfusion(spark, create_workspace(spark, "run-confusion"))
    backfill(job, data_dir, "prediction_log", restart=True)
    return job.table.read()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log to maintain per-batch metrics, updating them as late pairs arrive."""
    job = monitoring.BatchMetrics(spark, create_workspace(spark, "batch-metrics"))
    backfill(job, data_dir, "prediction_log")
    return job.metrics.read()


def stream_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log to archive every pair exactly once, across one stop and restart."""
    job = monitoring.PredictionArchive(
        spark, create_workspace(spark, "prediction-archive")
    )
    backfill(job, data_dir, "prediction_log", restart=True)
    return job.predictions.read()


def stream_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the model saves to track the latest model at each save path."""
    job = monitoring.CurrentModels(spark, create_workspace(spark, "current-models"))
    backfill(job, data_dir, "model_saves")
    return job.table.read()


def _write_idle_reports(
    spark: SparkSession, data_dir: str, consecutive: bool
) -> DataFrame:
    job = monitoring.BatchConfusion(spark, create_workspace(spark, "idle-stops"))
    backfill(job, data_dir, "prediction_log", fewest_batches=1)
    return job.write_idle_reports(consecutive)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def _load_confusion_counts(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    return runs.compute_confusion_from_log(_read_prediction_log(spark, data_dir), keys)
