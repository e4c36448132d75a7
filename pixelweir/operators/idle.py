"""Simulate idle timeouts: find where each run would have stopped and compute its metrics at that point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.operators.metrics import METRICS, summarize
from pixelweir.operators.ordering import with_counter_blocks
from pixelweir.options import IDLE_LIMIT


def find_idle_stops(
    confusion_df: DataFrame, consecutive: bool, idle_limit: int = IDLE_LIMIT
) -> DataFrame:
    """Return the ``stop_batch_no`` of each run, where ``batch_no`` is the zero-based interval index.

    A run stops at its ``idle_limit``-th empty interval, counted from its start. With ``consecutive``, the count
    starts at the first non-empty batch and resets whenever data arrives.

    Only the few intervals after each batch are stop candidates, and each task emits only the earliest
    candidates per run, which avoids sorting or iterating over an entire run.
    """
    batches_df = confusion_df.selectExpr(
        "run_id", "bigint(batch_no) as batch_no"
    ).distinct()
    # Treat the start of a run as a sentinel batch just before interval 0.
    anchors_expr = "array(batch_no)" if consecutive else "array(-1, batch_no)"
    min_idle_intervals, stop_rank = (idle_limit, 1) if consecutive else (1, idle_limit)
    return (
        batches_df.selectExpr("run_id", f"explode({anchors_expr}) as batch_no")
        .selectExpr("*", f"explode(sequence(0, {idle_limit})) as waited")
        .groupBy("run_id", F.expr("batch_no + waited as stop_batch_no"))
        .agg(F.min("waited").alias("waited"))
        .filter(f"waited >= {min_idle_intervals}")
        .selectExpr(
            "*",
            "row_number() over (partition by run_id order by stop_batch_no) as rank",
        )
        .filter(f"rank = {stop_rank}")
        .select("run_id", "stop_batch_no")
    )


def summarize_at_idle_stop(
    confusion_df: DataFrame, consecutive: bool, idle_limit: int = IDLE_LIMIT
) -> DataFrame:
    """Compute each run's metrics before its idle stop and its missed pair count from per-batch confusion counts.

    The join key includes ``block`` so that long runs do not cause partition skew.
    """
    blocked_df = with_counter_blocks(confusion_df.filter("batch_no >= 0"), "batch_no")
    stops_df = (
        blocked_df.select("run_id", "block")
        .distinct()
        .join(find_idle_stops(blocked_df, consecutive, idle_limit), "run_id")
    )
    flagged_df = blocked_df.join(stops_df, ["run_id", "block"]).selectExpr(
        "*", "batch_no < stop_batch_no as in_time"
    )
    counts_df = flagged_df.groupBy("run_id", "stop_batch_no").agg(
        F.expr("count(distinct if(in_time, batch_no, null)) as n_batches"),
        F.expr("sum(if(in_time, n_pairs, 0)) as n_rows"),
        F.expr("sum(if(in_time, 0, n_pairs)) as n_missed"),
    )
    metrics_df = summarize(flagged_df.filter("in_time"), ["run_id"]).select(
        "run_id", *METRICS
    )
    return counts_df.join(metrics_df, "run_id", "left")
