"""Helpers for staging intermediate tables in shared storage and for skew-tolerant lookup joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.session import overriding
from pixelweir.storage import literal, temporary_workspace, create_workspace

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SALTS_PER_PARTITION = 4


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that its lineage is truncated and it survives executor loss."""
    return _write_and_reload(df, create_workspace(df.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_workspace(spark, name) as workspace:
        yield lambda df: _write_and_reload(df, f"{workspace}/{next(table_ids)}")


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values needed to spread one key across all shuffle partitions."""
    return _SALTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with about one row per key.

    The lookup table is broadcast if its estimated size is within the session's broadcast threshold. Otherwise ``df``
    is salted with a hash of ``spread_by``, and each lookup row is replicated for every salt that occurs with its key.
    """
    spark = df.sparkSession
    size_bytes = lookup.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + 8 * len(lookup.columns))
    ).first()[0]
    if (
        size_bytes or 0
    ) <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold():
        return df.join(F.broadcast(lookup), join_key, how)
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_salt_count(spark)))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], how).drop("salt")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))
