"""Read an image folder ``<root>/<split>/<class>/...`` as the tables ``class_folders`` and ``image_files``.

Spark's built-in file sources skip empty folders and names that begin with a dot or an underscore, and omitting
one class folder shifts the labels of the others. Instead, Spark tasks list the directory tree breadth-first.
The listing is materialized, so all steps of a job see the same files and Spark plans joins using its actual size.

``root`` is a path mounted on every executor, or any URI supported by ``pyarrow.fs``.
"""

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.storage import (
    materialize,
    literal,
    get_task_file_system,
    create_workspace,
)

_ENTRY_SCHEMA = "file_path string, is_folder boolean"
_FILE_METADATA_TYPE = pa.struct(
    {"modified_at": pa.timestamp("us", "UTC"), "size_bytes": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000


def read_class_folders(
    spark: SparkSession, root: str, split: str | None = None
) -> DataFrame:
    """Return one (split, class_name) row per class folder, for one split or all splits."""
    folders_df = (
        _list_split_contents(spark, root, split)
        .filter("is_folder")
        .select(F.split("file_path", "/").alias("names"))
    )
    return materialize(
        folders_df.selectExpr("names[0] as split", "names[1] as class_name"),
        "class-folders",
    )


def read_image_files(
    spark: SparkSession, root: str, split: str | None = None
) -> DataFrame:
    """Read files recursively, one row per file; ``file_bytes`` is null if the file cannot be opened.

    Files are only opened if the query uses ``file_bytes``.
    """
    return load_files(
        list_files(spark, root, create_workspace(spark, "image-files"), split), root
    )


def list_files(
    spark: SparkSession, root: str, staging_dir: str, split: str | None = None
) -> DataFrame:
    """List the ``file_path`` of every file. Each directory level is written to ``staging_dir`` and repartitioned."""
    entries_df = _list_split_contents(spark, root, split)
    level_paths = []
    while not level_paths or not entries_df.isEmpty():
        level_paths.append(f"{staging_dir}/level-{len(level_paths)}")
        _descend(entries_df, root).write.parquet(level_paths[-1])
        entries_df = (
            spark.read.schema(_ENTRY_SCHEMA)
            .parquet(literal(level_paths[-1]))
            .filter("is_folder")
        )
    return (
        spark.read.schema(_ENTRY_SCHEMA)
        .parquet(*map(literal, level_paths))
        .filter("not is_folder")
        .drop("is_folder")
    )


def load_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Load the listed files as ``image_files`` rows, repartitioning first so a large class is read by many tasks."""
    file_system, base_path = get_task_file_system(root)

    def read_bytes(file_path: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{base_path}/{file_path}") as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    @F.arrow_udf("binary")
    def read_files(file_paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_bytes(file_path) for file_path in file_paths.to_pylist()], pa.binary()
        )

    @F.arrow_udf("modified_at timestamp, size_bytes bigint")
    def get_file_metadata(file_paths: pa.Array) -> pa.Array:
        file_infos = file_system.get_file_info(
            [f"{base_path}/{file_path}" for file_path in file_paths.to_pylist()]
        )
        return pa.array(
            [(info.mtime, info.size) for info in file_infos], _FILE_METADATA_TYPE
        )

    metadata_col = get_file_metadata("file_path")
    return _repartition_by_path(paths_df).select(
        "file_path",
        *(metadata_col[name].alias(name) for name in _FILE_METADATA_TYPE.names),
        read_files("file_path").alias("file_bytes"),
    )


def _list_split_contents(
    spark: SparkSession, root: str, split: str | None
) -> DataFrame:
    file_system, base_path = get_task_file_system(root)
    start_path = base_path if split is None else f"{base_path}/{split}"
    if file_system.get_file_info(start_path).type != pyarrow.fs.FileType.Directory:
        raise FileNotFoundError(f"{start_path} is not a folder")
    start_df = spark.createDataFrame(
        pa.table({"file_path": [split or ""], "is_folder": [True]})
    )
    return _descend(_descend(start_df, root) if split is None else start_df, root)


def _descend(entries_df: DataFrame, root: str) -> DataFrame:
    """Replace each folder entry with its direct children, leaving file entries unchanged."""
    file_system, base_path = get_task_file_system(root)

    def list_children(folder: str) -> Iterator[tuple[str, bool]]:
        """Return (name, is_folder) pairs. Mounted folders are listed lazily; PyArrow can only list others eagerly."""
        if isinstance(file_system, pyarrow.fs.LocalFileSystem):
            return (
                (entry.name, entry.is_dir())
                for entry in os.scandir(f"{base_path}/{folder}")
            )
        file_infos = file_system.get_file_info(
            pyarrow.fs.FileSelector(f"{base_path}/{folder}")
        )
        return (
            (info.base_name, info.type == pyarrow.fs.FileType.Directory)
            for info in file_infos
        )

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            folders = batch["file_path"].filter(is_folder).to_pylist()
            children = (
                (f"{folder}/{name}".lstrip("/"), is_dir)
                for folder in folders
                for name, is_dir in list_children(folder)
            )
            while chunk := list(islice(children, _ENTRIES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), batch.schema)

    return _repartition_by_path(entries_df).mapInArrow(expand_folders, _ENTRY_SCHEMA)


def _repartition_by_path(entries_df: DataFrame) -> DataFrame:
    # An explicit count stops AQE from coalescing the partitions: paths are small but expensive to process.
    n_partitions = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries_df.repartition(n_partitions, "file_path")
