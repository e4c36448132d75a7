"""Parquet and text tables in a job's output folder.

Writes never target an existing folder. A rerun or a replayed micro-batch writes a new version, which atomically
replaces the previous one for readers once it is complete. The previous version is then also hidden from direct
Spark reads, but is not deleted.
"""

import re
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pixelweir.session import map_concurrently
from pixelweir.storage import VersionedOutput, list_complete_folders, literal

# Up to this many partition folders, running one write job per partition is cheaper than sorting the text.
_SMALL_FOLDER_COUNT = 16


def replace_table(
    df: DataFrame, out_dir: str, name: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of table ``name`` with ``df`` and return a DataFrame over the written files."""
    spark = df.sparkSession
    with _get_output_versions(spark, out_dir, name).replacing() as folder:
        df.write.parquet(folder, partitionBy=divided_by)
    return _restore_columns(
        spark.read.schema(df.schema).parquet(literal(folder)), df.columns, divided_by
    )


def replace_tables(out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Run ``replace_table`` concurrently for several independent tables."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: replace_table(tables[name], out_dir, name), tables
            ),
        )
    )


def replace_text(
    lines_df: DataFrame,
    out_dir: str,
    name: str,
    divided_by: Sequence[str] = (),
    lines_per_file: int | None = None,
    keep_previous: bool = False,
) -> None:
    """Write the single non-partition column of ``lines_df`` to the output ``name`` as UTF-8 text files.

    With ``keep_previous``, previous versions stay visible to consumers that read all versions.
    """
    versions = _get_output_versions(lines_df.sparkSession, out_dir, name)
    with versions.writing() if keep_previous else versions.replacing() as folder:
        options = {
            "maxRecordsPerFile": lines_per_file or 0,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        partitions = (
            lines_df.select(*divided_by).distinct().take(_SMALL_FOLDER_COUNT + 1)
            if divided_by
            else []
        )
        if not 0 < len(partitions) <= _SMALL_FOLDER_COUNT:
            lines_df.write.partitionBy(*divided_by).options(**options).text(folder)
            return
        # Write each partition separately: ``partitionBy`` would sort all of the text and spill it to disk.
        for partition in partitions:
            partition_df = lines_df
            for column, value in zip(divided_by, partition):
                partition_df = partition_df.filter(
                    F.col(column).eqNullSafe(value)
                ).drop(column)
            partition_df.write.mode("append").options(**options).text(
                "/".join(
                    [folder, *map(_format_partition_folder, divided_by, partition)]
                )
            )


def get_output_folder(spark: SparkSession, out_dir: str, name: str) -> str:
    """Return the folder holding the current version of a job's table or text output."""
    folder = _get_output_versions(spark, out_dir, name).newest()
    if folder is None:
        raise FileNotFoundError(f"{out_dir} holds no complete output named {name!r}")
    return folder


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest version of a table written by ``replace_table``."""
    return spark.read.parquet(literal(get_output_folder(spark, out_dir, name)))


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    # limit(0) tells the optimizer that the DataFrame is empty, so no tasks are launched to scan it.
    return spark.createDataFrame([], schema).limit(0)


class IncrementalTable:
    """A table stored as one folder per load or micro-batch.

    Rewriting a batch replaces it, so a replayed micro-batch creates no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        divided_by: Sequence[str] = (),
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._path = path
        self._divided_by = divided_by

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write the table's columns from ``df`` as ``batch_id`` (default: the next ID) and return the stored batch."""
        return self._write(
            df, self._attempts(self.next_batch() if batch_id is None else batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or only the batches with an ID less than ``before``."""
        return self._scan(self._batches(before).values()).drop("batch")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given existing batches without scanning any other batch folders."""
        return self._scan(
            self._attempts(batch_id).newest() for batch_id in batch_ids
        ).drop("batch")

    def next_batch(self) -> int:
        """Return the ID following the highest written batch ID."""
        return max(self._batches(), default=-1) + 1

    def _write(self, df: DataFrame, attempts: VersionedOutput) -> DataFrame:
        with attempts.replacing() as folder:
            df.select(*self.schema.names).write.parquet(
                folder, partitionBy=self._divided_by
            )
        return self._scan([folder]).drop("batch")

    def _attempts(self, batch_id: int) -> VersionedOutput:
        return VersionedOutput(
            self._spark, f"{self._path}/batch={_format_batch_name(batch_id)}-"
        )

    def _batches(self, before: int | None = None) -> dict[int, str]:
        """Map each batch ID to the folder of its latest complete write attempt."""
        folders = list_complete_folders(self._spark, f"{literal(self._path)}/batch=*")
        batch_folders = (
            (int(re.search(r"=(-?\d+)-\d+$", folder)[1]), folder) for folder in folders
        )
        return {
            batch_id: folder
            for batch_id, folder in batch_folders
            if before is None or batch_id < before
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", StringType())])
        folders = list(folders)
        if not folders:
            return create_empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return _restore_columns(
            reader.parquet(*map(literal, folders)), schema.names, self._divided_by
        )


class UpsertTable(IncrementalTable):
    """An incremental table with upsert semantics: readers see the latest row for each key.

    Most batches store only their changes. Every ``WHOLE_EVERY`` batches, a full snapshot is written, and reads
    start from the latest snapshot.
    """

    WHOLE_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        divided_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, divided_by)
        self._key = list(key)
        self._written_here: deque[VersionedOutput] = deque()

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, whose keys must be unique. Return the stored batch, which contains at least these rows."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if batch_id > 0 and batch_id % self.WHOLE_EVERY == 0:
            changes_df = df.select(
                *self.schema.names, F.lit(_format_batch_name(batch_id)).alias("batch")
            )
            df = self._newest(
                self._scan(self._current(before=batch_id)).unionByName(changes_df)
            )
        attempts = self._attempts(batch_id)
        stored_df = self._write(df, attempts)
        self._written_here.append(attempts)
        if len(self._written_here) > 2 * self.WHOLE_EVERY:
            self._written_here.popleft().drop_own(keep=0)
        return stored_df

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to the batch with ID ``before``.

        ``matching`` holds a subset of the key columns and filters the table with a semi join, so only matching
        rows are shuffled for deduplication and returned.
        """
        folders = self._current(before)
        df = self._scan(folders)
        if matching is not None:
            df = df.join(matching, matching.columns, "semi")
        return (self._newest(df) if len(folders) > 1 else df).drop("batch")

    def _current(self, before: int | None) -> list[str]:
        batches = self._batches(before)
        last_snapshot_id = max(
            (batch_id for batch_id in batches if batch_id % self.WHOLE_EVERY == 0),
            default=0,
        )
        return [
            folder
            for batch_id, folder in batches.items()
            if batch_id >= last_snapshot_id
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("batch"))
        )
        return df.withColumn("age", recency_rank).filter("age = 1").drop("age")


def _format_partition_folder(column: str, value: object) -> str:
    """Return the Hive-style folder name that ``partitionBy`` uses for a partition value."""
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return f"{column}=" + re.sub(
        r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        text,
    )


def _get_output_versions(
    spark: SparkSession, out_dir: str, name: str
) -> VersionedOutput:
    return VersionedOutput(spark, f"{out_dir}/{name}/version=")


def _format_batch_name(batch_id: int) -> str:
    """Zero-pad the batch ID so that names sort in numeric order."""
    return f"{batch_id:010d}"


def _restore_columns(
    stored_df: DataFrame, columns: Sequence[str], divided_by: Sequence[str]
) -> DataFrame:
    if not divided_by:
        return stored_df
    # Partition folder names encode empty strings and nulls identically, and partition columns are never null here.
    return stored_df.fillna("", list(divided_by)).select(*columns)
