"""Analyze past runs using their options, model saves and logged predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir import options
from pixelweir.functions.extractors import BUILT_IN_EXTRACTORS
from pixelweir.operators.classes import with_predicted_class
from pixelweir.operators.metrics import (
    HITS_EXPR,
    filter_complete_pairs,
    confusion,
    summarize,
)
from pixelweir.operators.ordering import with_running_maxima, with_quantile_blocks

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_confusion_from_log(prediction_log: DataFrame, keys: list[str]) -> DataFrame:
    """Compute confusion counts from a prediction log, deduplicating replayed label/prediction pairs.

    Replayed pairs are exact duplicates, so ``distinct`` removes them. Including ``pair_id`` distributes a large
    run across partitions.
    """
    return confusion(
        filter_complete_pairs(prediction_log)
        .select("pair_id", *keys, "label", "prediction")
        .distinct(),
        keys,
    )


def find_option_problems(runs: DataFrame) -> DataFrame:
    """Return one row per run option that is 'invalid', or required but 'missing'."""
    required = {
        "run_mode": f"in {options.RUN_MODES}",
        "model_kind": f"in {options.MODEL_KINDS}",
        "save_path": "!= ''",
        "batch_size": "> 0",
    }
    optional = {
        "extractor": f"in {tuple(BUILT_IN_EXTRACTORS)}",
        "label_mode": f"in {options.LABEL_MODES}",
        "color_mode": f"in {options.COLOR_MODES}",
        "interpolation": f"in {options.INTERPOLATIONS}",
    }

    def build_check_expr(name: str, condition: str) -> str:
        is_missing = f"{name} is null" if name in required else "false"
        problem = f"case when {is_missing} then 'missing' when not {name} {condition} then 'invalid' end"
        return f"struct('{name}' as option_name, {problem} as problem, string({name}) as given_value)"

    check_exprs = ", ".join(
        build_check_expr(name, condition)
        for name, condition in (required | optional).items()
    )
    return runs.selectExpr("run_id", f"inline(array({check_exprs}))").filter(
        "problem is not null"
    )


def build_leaderboard(prediction_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean and best final test metrics for each model kind and extractor."""
    test_runs = runs.filter(
        "run_mode = 'predict' and split = 'test' and model_kind is not null"
    ).select(
        "run_id",
        "model_kind",
        F.coalesce("extractor", F.lit(options.DEFAULT_EXTRACTOR)).alias("extractor"),
    )
    return (
        summarize(compute_confusion_from_log(prediction_log, ["run_id"]), ["run_id"])
        .join(test_runs, "run_id")
        .groupBy("model_kind", "extractor")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("n_rows").alias("n_rows"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.avg("macro_f1").alias("mean_macro_f1"),
            F.min_by("run_id", F.struct(-F.col("accuracy"), "run_id")).alias(
                "best_run_id"
            ),
            F.max("accuracy").alias("best_accuracy"),
        )
    )


def find_single_prediction_runs(prediction_log: DataFrame) -> DataFrame:
    """Return runs that saw multiple classes but predicted only one, with their majority-class baseline accuracy."""
    n_rows = F.sum("n_pairs")
    return (
        compute_confusion_from_log(prediction_log, ["run_id"])
        .groupBy("run_id")
        .agg(
            F.min("prediction").alias("prediction"),
            F.max("prediction").alias("last_prediction"),
            n_rows.alias("n_rows"),
            F.count("*").alias("n_labels"),
            (F.sum(F.expr(HITS_EXPR)) / n_rows).alias("accuracy"),
            (F.max("n_pairs") / n_rows).alias("majority_accuracy"),
        )
        .filter("prediction = last_prediction and n_labels > 1")
        .drop("last_prediction")
    )


def compute_accuracy_by_name(
    prediction_log: DataFrame, runs: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute each run's accuracy by class index and by class name.

    Labels are indexed by the run's own split and predictions by the train split, so the same index can refer to
    different classes. Class names are joined to the aggregated confusion counts rather than to individual pairs.
    """
    run_splits = runs.select(
        "run_id", F.coalesce("split", F.lit("train")).alias("split")
    )
    confusion_counts = compute_confusion_from_log(prediction_log, ["run_id"]).join(
        run_splits, "run_id"
    )
    named_counts = with_predicted_class(
        confusion_counts.join(classes, ["split", "label"], "left"), classes
    )
    return named_counts.groupBy("run_id").agg(
        F.expr("sum(n_pairs) as n_rows"),
        F.expr(
            "sum(if(class_name is null or predicted_class is null, n_pairs, 0)) as n_unnamed"
        ),
        F.expr(f"sum({HITS_EXPR}) / sum(n_pairs) as number_accuracy"),
        F.expr(
            "sum(if(class_name = predicted_class, n_pairs, 0)) / sum(n_pairs) as name_accuracy"
        ),
    )


def compute_accuracy_quantiles(prediction_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate quantiles of per-batch accuracy for each model kind, using a mergeable sketch."""
    model_kinds = runs.filter(F.col("model_kind").isNotNull()).select(
        "run_id", "model_kind"
    )
    quantiles = F.percentile_approx("accuracy", list(_QUANTILES.values()))
    return (
        compute_confusion_from_log(prediction_log, ["run_id", "batch_no"])
        .groupBy("run_id", "batch_no")
        .agg((F.sum(F.expr(HITS_EXPR)) / F.sum("n_pairs")).alias("accuracy"))
        .join(model_kinds, "run_id")
        .groupBy("model_kind")
        .agg(
            F.count("*").alias("n_batches"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def build_save_struct() -> Column:
    """Build a model save struct ordered by time, then id, so the maximum per path is its current save."""
    return F.struct("saved_at", "save_id", "run_id", "batch_no", "n_rows")


def find_loaded_models(runs: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the latest save at each predict run's path as of its start time, or nulls if there was none.

    This as-of join unions saves and run starts into one timeline per path and forward-fills the latest save.
    That avoids a many-to-many join of runs and saves when many runs share a path.
    """
    start_events = runs.filter(F.col("run_mode") == "predict").select(
        "save_path", F.unix_micros("started_at").alias("moment"), "run_id"
    )
    save_events = saves.select(
        "save_path",
        F.unix_micros("saved_at").alias("moment"),
        build_save_struct().alias("save"),
    )
    deduplicated_saves = save_events.groupBy("save_path", "moment").agg(
        F.max("save").alias("save")
    )
    timeline = with_quantile_blocks(
        start_events.unionByName(deduplicated_saves, allowMissingColumns=True),
        "moment",
        like=start_events.select("moment").union(save_events.select("moment")),
    )
    # Save events have a null run_id and nulls sort first, so a save precedes a run start with the same timestamp.
    forward_filled = with_running_maxima(
        timeline, ["save_path"], ["moment", "run_id"], held="save"
    )
    return forward_filled.filter(F.col("run_id").isNotNull()).select(
        "run_id",
        "held.save_id",
        F.col("held.run_id").alias("train_run_id"),
        F.col("held.batch_no").alias("train_batch_no"),
        F.col("held.n_rows").alias("train_rows"),
    )
