"""Utilities for the cluster's shared file system, accessed through Spark's Hadoop configuration."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from threading import Lock

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark creates in a folder once the write is complete.
_SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 8


def create_workspace(spark: SparkSession, job_name: str) -> str:
    """Return a unique workspace path under ``spark.checkpoint.dir`` for one run of a job.

    The setting is optional only in local mode, which falls back to the system's temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = Path(tempfile.gettempdir(), f"pixelweir-{sc.applicationId}").as_uri()
    return f"{base_dir.rstrip('/')}/pixelweir/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, job_name: str) -> Iterator[str]:
    """Create a folder at a new ``create_workspace`` path and delete it on exit."""
    folder = create_workspace(spark, job_name)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame, name: str, rows_per_group: int | None = None
) -> DataFrame:
    """Write ``df`` to a new workspace and read it back, to avoid recomputing it in several branches of a plan.

    For very large rows, ``rows_per_group`` caps the Parquet row group size, which limits how many rows the writer
    and readers hold in memory.
    """
    folder = create_workspace(df.sparkSession, name)
    writer = df.write
    if rows_per_group is not None:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group).option(
            "compression", "zstd"
        )
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(literal(folder))


class VersionedOutput:
    """An output stored as one folder per version, each named ``prefix`` followed by a version number.

    Readers use the latest complete version. This makes replacement atomic on every file system: a failed write
    leaves the previous version readable, and no existing data has to be deleted.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._prefix = prefix
        self._pattern = literal(prefix) + "[0-9]" * _VERSION_DIGITS
        self._last_reserved = -1
        self._written_here: list[str] = []
        self._lock = Lock()

    def newest(self) -> str | None:
        """Return the latest complete version's path, in the form used to write it, or None if there is none."""
        complete_folders = list_complete_folders(self._spark, self._pattern)
        return (
            self._prefix + complete_folders[-1][-_VERSION_DIGITS:]
            if complete_folders
            else None
        )

    def reserve(self) -> str:
        """Reserve an unused version folder for a later write. Among concurrent writes, the latest reservation wins."""
        with self._lock:
            existing_versions = [
                int(folder[-_VERSION_DIGITS:])
                for folder in _glob_paths(self._spark, self._pattern)
            ]
            self._last_reserved = max([self._last_reserved, *existing_versions]) + 1
            return f"{self._prefix}{self._last_reserved:0{_VERSION_DIGITS}d}"

    @contextmanager
    def writing(self, reserved_folder: str | None = None) -> Iterator[str]:
        """Yield the version folder to write to, and mark it complete if the context exits without an error."""
        folder = reserved_folder or self.reserve()
        yield folder
        file_system, marker_path = _resolve_hadoop_path(
            self._spark, f"{folder}/{_SUCCESS_MARKER}"
        )
        file_system.createNewFile(marker_path)
        with self._lock:
            self._written_here.append(folder)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Like ``writing``, but then rename previous versions to hidden paths that Spark ignores.

        They are not deleted, but reading the parent folder directly returns only the new version.
        """
        with self.writing() as folder:
            yield folder
        version = folder[-_VERSION_DIGITS:]
        for existing_folder in (
            _glob_paths(self._spark, self._pattern) if int(version) else ()
        ):
            if existing_folder[-_VERSION_DIGITS:] < version:
                file_system, hidden_path = _resolve_hadoop_path(
                    self._spark, _get_hidden_path(existing_folder)
                )
                if not file_system.rename(
                    _resolve_hadoop_path(self._spark, existing_folder)[1], hidden_path
                ):
                    raise OSError(
                        f"{existing_folder} has been replaced but could not be hidden"
                    )

    def drop_own(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions written by this instance. Other versions are left untouched."""
        with self._lock:
            for folder in sorted(self._written_here, reverse=True)[keep:]:
                for path in (folder, _get_hidden_path(folder)):
                    file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
                    file_system.delete(hadoop_path, True)
                self._written_here.remove(folder)


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a success marker, sorted by name."""
    return sorted(
        marker.removesuffix(f"/{_SUCCESS_MARKER}")
        for marker in _glob_paths(spark, f"{pattern}/{_SUCCESS_MARKER}")
    )


def get_task_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a mounted path or URI to a PyArrow file system and a path within it, for Python code in Spark tasks."""
    # Hadoop does not percent-encode local URIs, and uses its own s3a scheme for S3.
    path = re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", path))
    file_system, fs_path = pyarrow.fs.FileSystem.from_uri(
        path if ":/" in path else os.path.abspath(path)
    )
    return file_system, fs_path.rstrip("/")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Count a Parquet file's row groups, the upper bound on its scan parallelism. Only the footer is read."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(file_uri)
    )
    reader_class = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRowGroups().size()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return _get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def _get_hidden_path(folder: str) -> str:
    parent, _, name = folder.rpartition("/")
    return f"{parent}/_replaced-{name.replace('=', '-')}"


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
