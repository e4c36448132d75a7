"""Backfill a streaming job's tables by replaying a stored table as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession

from pixelweir.options import BYTES_PER_TRIGGER
from pixelweir.sources.streams import create_file_stream_reader
from pixelweir.sources.tables import (
    SCHEMAS,
    list_input_files,
    read_table,
    repartition_if_needed,
    get_table_path,
)
from pixelweir.storage import literal, get_size_in_bytes, create_workspace
from pixelweir.streaming.job import StreamJob

_STORED_BYTES_PER_STATE_PARTITION = 256 << 20


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fewest_batches: int = 1,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream a stored table in at least ``fewest_batches`` micro-batches of up to about ``bytes_per_trigger`` each.

    The table is read in place unless it has too few files, in which case a repartitioned copy is staged first.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = get_size_in_bytes(spark, get_table_path(data_dir, name))
    files = list_input_files(df)
    n_batches = max(fewest_batches, math.ceil(size_bytes / bytes_per_trigger))
    if len(files) >= n_batches:
        max_bytes = min(bytes_per_trigger, math.ceil(size_bytes / fewest_batches))
        # The file stream source requires a folder or a glob, so use a glob to support single-file tables too.
        pattern = get_table_path(data_dir, f"{{{name}}}")
        return repartition_if_needed(
            create_file_stream_reader(
                spark, SCHEMAS[name], bytes_per_trigger=max_bytes
            ).parquet(pattern),
            files,
        )
    staging_dir = create_workspace(spark, name)
    files_per_batch = spark.sparkContext.defaultParallelism
    df.repartition(n_batches * files_per_batch).write.parquet(staging_dir)
    return create_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        literal(staging_dir)
    )


def backfill(
    job: StreamJob,
    data_dir: str,
    name: str,
    fewest_batches: int = 2,
    restart: bool = False,
) -> None:
    """Run ``job`` over an entire table. With ``restart``, stop it after one micro-batch and then resume it."""
    spark = job.spark
    # The number of state partitions is fixed on the first run, and each one adds overhead to every micro-batch.
    required_partitions = (
        get_size_in_bytes(spark, get_table_path(data_dir, name))
        // _STORED_BYTES_PER_STATE_PARTITION
    )
    job.settings["spark.sql.shuffle.partitions"] = str(
        max(required_partitions, spark.sparkContext.defaultParallelism)
    )
    stream_df = stream_table(spark, data_dir, name, fewest_batches)
    if restart:
        job.run_one_batch(stream_df)
    job.drain(stream_df)
