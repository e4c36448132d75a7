"""Partition a bucket's pairwise comparisons into tiles so that no single task holds a large bucket.

Members with the same ``group`` are already known to be connected. A bucket's largest group occupies its last chunks,
which are never compared with each other, so the cost of a very large group is linear rather than quadratic.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

TILE_COLUMNS = ["bucket", "low_chunk", "high_chunk"]


def count_chunks(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Return each bucket's ``largest`` group and the chunk counts inside and outside it. Null means ungrouped."""
    largest_group = F.max(F.when(F.isnotnull("group"), F.struct("count", "group")))
    largest_group_size = F.coalesce(largest_group["count"], F.lit(0))
    group_sizes = members.groupBy("bucket", "group").count()
    return group_sizes.groupBy("bucket").agg(
        largest_group["group"].alias("largest"),
        F.ceil(largest_group_size / chunk_rows).alias("n_inside"),
        F.ceil((F.sum("count") - largest_group_size) / chunk_rows).alias("n_outside"),
    )


def group_by_tile(members: DataFrame, spread_by: str) -> GroupedData:
    """Group members into tiles of one or two chunks of a bucket. Expects members joined to ``count_chunks`` output."""
    hash_sql = f"xxhash64({spread_by})"
    return (
        members.filter("n_outside > 0")
        .selectExpr(
            "* except (largest, n_inside, n_outside)",
            f"if(group = largest, n_outside + pmod({hash_sql}, n_inside), pmod({hash_sql}, n_outside)) as chunk",
            "explode(sequence(0, n_outside + if(group = largest, 0, n_inside) - 1)) as other",
        )
        .selectExpr(
            "* except (other)",
            "least(chunk, other) as low_chunk",
            "greatest(chunk, other) as high_chunk",
        )
        .groupBy(*TILE_COLUMNS)
    )
