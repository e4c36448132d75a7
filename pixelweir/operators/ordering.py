"""Running totals and maxima within groups that may be too large for one task.

A standard window sorts an entire group in one task. Here each group is range-partitioned into blocks: a window
runs within each block, and the aggregate of all preceding blocks is joined in from one row per block.
The input must have a ``block`` column that is non-decreasing in the sort order.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS_PER_PARTITION = 4


def with_hash_blocks(df: DataFrame, column: str) -> DataFrame:
    """Derive ``block`` from a 64-bit hash column. Hashes are uniformly distributed, so the leading bits suffice."""
    return df.withColumn(
        "block", F.shiftright(column, 64 - _get_block_count(df).bit_length())
    )


def with_counter_blocks(df: DataFrame, column: str) -> DataFrame:
    """Derive ``block`` from a 32-bit counter unique within each group: up to 65,536 blocks of up to 65,536 rows."""
    return df.withColumn("block", F.shiftright(column, 16))


def with_quantile_blocks(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Derive ``block`` by bucketing a numeric column at its quantiles in ``like``, a cheaper table to scan."""
    n_blocks = _get_block_count(df)
    quantiles = like.approxQuantile(
        column, [i / n_blocks for i in range(1, n_blocks)], 0.5 / n_blocks
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    blocked_df = Bucketizer(
        splits=splits, inputCol=column, outputCol="block"
    ).transform(df)
    return blocked_df.withColumn("block", F.expr("int(block)"))


def with_running_totals(
    df: DataFrame, keys: list[str], order_by: list[str], **totals: str
) -> DataFrame:
    """Add a per-group running total of each named SQL expression, including the current row."""
    return _with_running_aggregates(
        df, keys, order_by, totals, "sum", combined="coalesce({earlier} + {own}, {own})"
    )


def with_running_maxima(
    df: DataFrame, keys: list[str], order_by: list[str], **maxima: str
) -> DataFrame:
    """Like ``with_running_totals``, but add running maxima. Nulls are ignored."""
    return _with_running_aggregates(
        df, keys, order_by, maxima, "max", combined="greatest({earlier}, {own})"
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    exprs: dict[str, str],
    agg_func: str,
    combined: str,
) -> DataFrame:
    partition_by = ", ".join(keys)
    block_keys = [*keys, "block"]
    prefix_window = f"partition by {partition_by} order by block rows between unbounded preceding and 1 preceding"
    local_window = f"partition by {partition_by}, block order by {', '.join(order_by)} rows unbounded preceding"

    block_aggs = (
        F.expr(f"{agg_func}({expr}) as {name}") for name, expr in exprs.items()
    )
    prefix_aggs = ", ".join(
        f"{agg_func}({name}) over ({prefix_window}) as {name}" for name in exprs
    )
    prefix_df = (
        df.groupBy(*block_keys)
        .agg(*block_aggs)
        .selectExpr(*block_keys, f"struct({prefix_aggs}) as earlier")
    )
    local_aggs = {
        name: F.expr(f"{agg_func}({expr}) over ({local_window})")
        for name, expr in exprs.items()
    }
    return (
        df.withColumns(local_aggs)
        .join(prefix_df, block_keys, "left")
        .withColumns(
            {
                name: F.expr(combined.format(earlier=f"earlier.{name}", own=name))
                for name in exprs
            }
        )
        .drop("block", "earlier")
    )


def _get_block_count(df: DataFrame) -> int:
    return _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
