"""Ingest an image folder into tables. Rerunning a job overwrites its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.bitmaps import blend
from pixelweir.functions.extractors import Extractor, extract
from pixelweir.operators.classes import number_classes
from pixelweir.operators.samples import (
    FAULTS,
    accepted,
    load_samples,
    open_samples,
    rejected_files,
)
from pixelweir.options import DEFAULT_EXTRACTOR, LoaderOptions
from pixelweir.session import cached
from pixelweir.sinks.tables import replace_table, replace_tables


def ingest_images(
    files_df: DataFrame,
    class_folders_df: DataFrame,
    out_dir: str,
    options: LoaderOptions = LoaderOptions(),
    strict: bool = False,
) -> DataFrame:
    """Write ``images`` (partitioned by split), ``classes`` and ``rejects``, and return the image table.

    Each file is read and decoded once, and pixel data is never shuffled. With ``strict``, an unreadable image or one
    in an unknown class folder fails the job instead of going to ``rejects``, leaving existing tables unchanged.
    """
    classes_df = number_classes(class_folders_df)
    samples_df = load_samples(files_df, classes_df, options)
    return _write_tables(
        _raise_on_faults(samples_df) if strict else samples_df,
        classes_df,
        out_dir,
        "images",
    )


def ingest_features(
    files_df: DataFrame,
    class_folders_df: DataFrame,
    out_dir: str,
    extractor: Extractor = DEFAULT_EXTRACTOR,
) -> DataFrame:
    """Write ``features`` (partitioned by split), ``classes`` and ``rejects``, and return the feature table."""
    classes_df = number_classes(class_folders_df)
    options = LoaderOptions()
    features_col = extract(blend("bitmap", options, channel_axis=2), extractor).alias(
        "features"
    )
    samples_df = open_samples(files_df, classes_df, options).select(
        "file_path", "split", "label", features_col, "reason"
    )
    return _write_tables(samples_df, classes_df, out_dir, "features")


def _write_tables(
    samples_df: DataFrame, classes_df: DataFrame, out_dir: str, table_name: str
) -> DataFrame:
    with cached(samples_df):
        output_df = replace_table(accepted(samples_df), out_dir, table_name, ["split"])
        replace_tables(out_dir, classes=classes_df, rejects=rejected_files(samples_df))
    return output_df


def _raise_on_faults(samples_df: DataFrame) -> DataFrame:
    error = F.raise_error(F.concat_ws(": ", "reason", "file_path"))
    return samples_df.withColumn(
        "reason",
        F.when(F.col("reason").isin(*FAULTS), error).otherwise(F.col("reason")),
    )
