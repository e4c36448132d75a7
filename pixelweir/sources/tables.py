"""Readers for the input tables, each stored as a Parquet file or folder ``<name>.parquet`` with a declared schema."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelweir.storage import count_row_groups, get_size_in_bytes

SCHEMAS = {
    "class_folders": "split string, class_name string",
    "image_files": "file_path string, modified_at timestamp, size_bytes bigint, file_bytes binary",
    "bitmaps": "bitmap_id bigint, height int, width int, channels int, pixels binary",
    "wire_lines": "line_id bigint, sender_id bigint, split string, received_at timestamp, payload string",
    "image_records": (
        "record_id bigint, sender_id bigint, split string, received_at timestamp, "
        "image array<smallint>, label int"
    ),
    "job_runs": (
        "run_id bigint, started_at timestamp, run_mode string, model_kind string, extractor string, "
        "split string, batch_size int, label_mode string, color_mode string, interpolation string, "
        "save_path string"
    ),
    "model_saves": (
        "save_id bigint, run_id bigint, batch_no int, saved_at timestamp, save_path string, n_rows int"
    ),
    "prediction_log": (
        "pair_id bigint, run_id bigint, batch_no int, scored_at timestamp, label int, prediction int"
    ),
}

# Up to this many files, it is worth opening each one to count its row groups.
_SMALL_FILE_COUNT = 8
_STORED_BYTES_PER_TASK = 32 << 20


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_image_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are large and expensive to process, repartitioning if needed to use all cores."""
    df = read_table(spark, data_dir, name)
    return repartition_if_needed(df, list_input_files(df))


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Return the input files of ``df``. The array stays in the JVM, so counting millions of paths is cheap."""
    return df._jdf.inputFiles()


def repartition_if_needed(df: DataFrame, parquet_files: Sequence[str]) -> DataFrame:
    """Repartition by the first column if a scan of these files would leave cores idle.

    One row group can hold thousands of images. Inputs with enough files or row groups are not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(parquet_files) > _SMALL_FILE_COUNT
        or sum(count_row_groups(spark, file) for file in parquet_files) >= n_cores
    ):
        return df
    return df.repartition(n_cores, df.columns[0])


def repartition_evenly(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a subset of table ``name`` by its first column to balance the load across all cores.

    The rows of a dataset split tend to be clustered in a few scan tasks. The shuffle is only worthwhile before
    very expensive processing.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        get_size_in_bytes(spark, get_table_path(data_dir, name))
        / (n_cores * _STORED_BYTES_PER_TASK)
    )
    return df.repartition(n_cores * max(tasks_per_core, 1), df.columns[0])
