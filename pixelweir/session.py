"""Helpers for configuring a SparkSession, caching DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's defaults suit rows of a few hundred bytes. Here a row holds an image, or a JSON line with a batch of images.
IMAGE_SETTINGS = {
    # Thousands of such rows per batch would use gigabytes of memory in every task.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # This is also the minimum file split size. A split of this size holds hundreds of images.
    "spark.sql.files.openCostInBytes": "256k",
}

_NEW_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_cached_dfs: list[DataFrame] = []
_cache_lock = Lock()


def session_builder(app_name: str = "pixelweir") -> SparkSession.Builder:
    """Return a session builder tuned for image data. The library also works with any other session."""
    return SparkSession.builder.appName(app_name).config(
        map=IMAGE_SETTINGS | _NEW_SESSION_SETTINGS
    )


@contextmanager
def overriding(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Lineage is preserved, so losing an executor only causes recomputation.

    Equivalent plans share one cache entry, so it is unpersisted only when the last context using it exits.
    """
    with _cache_lock:
        df.persist(storage_level)
        _cached_dfs.append(df)
    try:
        yield df
    finally:
        with _cache_lock:
            _cached_dfs.remove(df)
            if not any(map(df.sameSemantics, _cached_dfs)):
                df.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Model fits and small writes are sequences of short stages, so they benefit from running concurrently.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
