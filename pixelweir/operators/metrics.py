"""Accuracy and macro precision, recall and F1 for any grouping of (label, prediction) pairs.

All metrics derive from confusion matrix counts. These are partially aggregated before the shuffle, so a group
with billions of pairs costs no more downstream than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.operators.ordering import with_running_totals, with_counter_blocks
from pixelweir.storage import materialize

METRICS = ("accuracy", "macro_precision", "macro_recall", "macro_f1")
CLASS_COUNTS = ("n_actual", "n_predicted", "n_hits")

# Number of correct predictions in a confusion matrix cell.
HITS_EXPR = "if(label = prediction, n_pairs, 0)"

# Scores are quantized to multiples of this step so their deltas sum without floating-point drift.
_SCORE_STEP = "pow(2, -46)"


def filter_complete_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter("label is not null and prediction is not null")


def confusion(pairs_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each observed (label, prediction) combination per group as ``n_pairs``."""
    return (
        filter_complete_pairs(pairs_df)
        .groupBy(*keys, "label", "prediction")
        .agg(F.expr("count(*) as n_pairs"))
    )


def compute_class_counts(
    confusion_df: DataFrame, keys: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Return actual, predicted and true positive counts per ``class_label``, and the max of each ``maxima`` column."""
    unpivot_expr = f"""
        stack(2,
            label, bigint(n_pairs), 0L, bigint({HITS_EXPR}),
            prediction, 0L, bigint(n_pairs), 0L
        ) as (class_label, n_actual, n_predicted, n_hits)"""
    agg_exprs = [f"sum({name}) as {name}" for name in CLASS_COUNTS] + [
        f"max({name}) as {name}" for name in maxima
    ]
    return (
        confusion_df.selectExpr(*keys, *maxima, unpivot_expr)
        .groupBy(*keys, "class_label")
        .agg(*map(F.expr, agg_exprs))
    )


def build_class_report(confusion_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the counts, precision, recall and F1 for each class in each group."""
    score_exprs = (
        f"{score} as class_{name}"
        for name, score in _build_class_score_exprs(*CLASS_COUNTS).items()
    )
    return compute_class_counts(confusion_df, keys).selectExpr("*", *score_exprs)


def summarize(
    confusion_df: DataFrame,
    keys: Sequence[str] = (),
    maxima: Sequence[str] = (),
    keep_classes: bool = False,
) -> DataFrame:
    """Return ``n_rows``, the max of each ``maxima`` column, the four metrics and optionally ``classes`` per group.

    Macro metrics are unweighted means over the classes that appear in the group as a label or a prediction.
    Classes with only zero counts are listed but excluded from the means. Groups with no pairs are omitted.
    """
    agg_exprs = [
        "sum(n_actual) as n_rows",
        *(f"max({name}) as {name}" for name in maxima),
    ]
    agg_exprs.append("try_divide(sum(n_hits), sum(n_actual)) as accuracy")
    for name, score in _build_class_score_exprs(*CLASS_COUNTS).items():
        agg_exprs.append(
            f"avg({score}) filter (where n_actual + n_predicted > 0) as macro_{name}"
        )
    if keep_classes:
        class_struct = "struct(class_label as label, n_actual, n_predicted, n_hits)"
        agg_exprs.append(f"sort_array(collect_list({class_struct})) as classes")
    return (
        compute_class_counts(confusion_df, keys, maxima)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .filter("n_rows > 0")
    )


def compute_final_summary(
    confusion_df: DataFrame, keys: list[str], batch_col: str
) -> DataFrame:
    """Apply ``summarize`` across all batches of each group and add the batch count as ``n_batches``."""
    batch_counts_df = confusion_df.groupBy(*keys).agg(
        F.count_distinct(batch_col).alias("n_batches")
    )
    summary_df = summarize(confusion_df, keys, keep_classes=True)
    result_df = (
        summary_df.join(batch_counts_df, keys)
        if keys
        else attach_summary_columns(summary_df, batch_counts_df, ["n_batches"])
    )
    return result_df.selectExpr(*keys, "n_batches", "n_rows", *METRICS, "classes")


def attach_summary_columns(
    df: DataFrame, summary_df: DataFrame, columns: Sequence[str] = METRICS
) -> DataFrame:
    """Add ``columns`` from the single-row ``summary_df`` to every row."""
    scalar_subquery = summary_df.select(F.struct(*columns)).scalar()
    return df.withColumn("summary", scalar_subquery).selectExpr(
        "* except (summary)", "summary.*"
    )


def compute_running_summary(
    confusion_df: DataFrame, keys: list[str], batch_col: str
) -> DataFrame:
    """Compute cumulative metrics per group, up to and including each batch.

    A class's scores only change in batches where it appears. A running total of those deltas gives the sum of
    the scores after any batch, which avoids a cross join of batches and classes.
    """
    counts_df = materialize(
        compute_class_counts(confusion_df, [*keys, batch_col]), "class-counts"
    )
    totals = {f"all_{name}": name for name in CLASS_COUNTS}
    scores = _build_class_score_exprs(*totals)
    prev_scores = _build_class_score_exprs(
        *(f"({total} - {count})" for total, count in totals.items())
    )
    deltas = {
        "n_rows": "n_actual",
        "n_right": "n_hits",
        "n_classes": "int(all_n_actual + all_n_predicted = n_actual + n_predicted)",
        **{
            name: f"rint({scores[name]} / {_SCORE_STEP}) - rint({prev_scores[name]} / {_SCORE_STEP})"
            for name in scores
        },
    }
    batch_deltas_df = (
        with_running_totals(
            with_counter_blocks(counts_df, batch_col),
            [*keys, "class_label"],
            [batch_col],
            **totals,
        )
        .groupBy(*keys, batch_col)
        .agg(*(F.expr(f"sum({delta}) as {name}") for name, delta in deltas.items()))
    )
    blocked_df = with_counter_blocks(
        materialize(batch_deltas_df, "score-changes"), batch_col
    )
    cumulative_df = with_running_totals(
        blocked_df, keys, [batch_col], **{name: name for name in deltas}
    )
    macro_exprs = (
        f"{name} * {_SCORE_STEP} / n_classes as macro_{name}" for name in scores
    )
    return cumulative_df.selectExpr(
        *keys, batch_col, "n_rows", "n_right / n_rows as accuracy", *macro_exprs
    )


def _build_class_score_exprs(
    n_actual: str, n_predicted: str, n_hits: str
) -> dict[str, str]:
    """Build SQL expressions for per-class precision, recall and F1. Each evaluates to 0 when undefined."""
    return {
        "precision": f"{n_hits} / greatest({n_predicted}, 1)",
        "recall": f"{n_hits} / greatest({n_actual}, 1)",
        "f1": f"2 * {n_hits} / greatest({n_predicted} + {n_actual}, 1)",
    }
