"""Streaming jobs that maintain aggregates of predictions, model saves and images.

Late and duplicate rows can arrive after any delay, so there is no watermark. IDs and running aggregates stay in
Spark's state store, and each micro-batch upserts only the aggregates it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.functions.extractors import extract
from pixelweir.functions.textures import LBP_BINS
from pixelweir.operators.idle import summarize_at_idle_stop
from pixelweir.operators.metrics import filter_complete_pairs, summarize
from pixelweir.operators.records import filter_labelled, with_features
from pixelweir.operators.runs import build_save_struct
from pixelweir.operators.traffic import batch_start
from pixelweir.session import cached
from pixelweir.sinks.reports import write_text_reports
from pixelweir.sinks.tables import (
    IncrementalTable,
    UpsertTable,
    create_empty_table,
    replace_table,
)
from pixelweir.sources.tables import SCHEMAS
from pixelweir.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """Aggregates a stream of the ``source`` table by ``key`` and upserts the results into ``table``."""

    source: str
    key: tuple[str, ...]
    reads_pictures = False

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = self.plan(create_empty_table(spark, SCHEMAS[self.source])).schema
        self.table = UpsertTable(spark, f"{out_dir}/table", schema, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class RunConfusion(RunningAggregate):
    """Maintains confusion matrix counts per run, with the first and last batch in which each cell occurred."""

    source = "prediction_log"
    key = ("run_id", "label", "prediction")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            _deduplicate_pairs(stream_df)
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_pairs"),
                F.min("batch_no").alias("first_batch_no"),
                F.max("batch_no").alias("last_batch_no"),
            )
        )


class BatchConfusion(RunningAggregate):
    """Maintains confusion matrix counts per run and batch."""

    source = "prediction_log"
    key = ("run_id", "batch_no", "label", "prediction")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("n_pairs"), F.max("scored_at").alias(
            "last_scored_at"
        )
        return _deduplicate_pairs(stream_df).groupBy(*self.key).agg(*agg_exprs)

    def write_idle_reports(self, consecutive: bool) -> DataFrame:
        """Write each run's report, as of its idle stop, to the ``final`` table and to text files.

        A late pair can fill an idle gap and shift the stop point, so stop points are derived from the counts on demand.
        """
        final_df = replace_table(
            summarize_at_idle_stop(self.table.read(), consecutive),
            self.out_dir,
            "final",
        )
        write_text_reports(final_df, self.out_dir, key="run_id")
        return final_df


class BatchMetrics(BatchConfusion):
    """Maintains confusion counts and a ``metrics`` table, recomputing a batch's metrics when its counts change."""

    _BATCH = ["run_id", "batch_no"]

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = self._summaries(create_empty_table(spark, self.table.schema)).schema
        self.metrics = UpsertTable(spark, f"{out_dir}/metrics", schema, self._BATCH)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_keys_df = self.table.write(batch_df, batch_id).select(*self._BATCH)
        self.metrics.write(
            self._summaries(self.table.read(matching=changed_keys_df)), batch_id
        )

    def _summaries(self, confusion_df: DataFrame) -> DataFrame:
        return summarize(confusion_df, self._BATCH, maxima=["last_scored_at"])


class CurrentModels(RunningAggregate):
    """Tracks the latest model save and the number of saves for each path."""

    source = "model_saves"
    key = ("save_path",)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.dropDuplicates(["save_id"])
            .groupBy(*self.key)
            .agg(
                F.max(build_save_struct()).alias("held"), F.count("*").alias("n_saves")
            )
            .select("*", "held.*")
            .select(
                *self.key,
                "save_id",
                "run_id",
                "batch_no",
                "saved_at",
                "n_rows",
                "n_saves",
            )
        )


class ClassTextures(RunningAggregate):
    """Tracks the mean local binary pattern histogram per class and batch to monitor input drift."""

    source = "image_records"
    key = ("split", "batch_start", "label")
    reads_pictures = True

    def plan(self, stream_df: DataFrame) -> DataFrame:
        bin_means_sql = ", ".join(
            f"avg(features[{bin_index}])" for bin_index in range(LBP_BINS)
        )
        return (
            with_features(filter_labelled(stream_df), extract("image", "lbp"))
            .select("split", batch_start(), "label", "features")
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("n_rows"),
                F.expr(f"array({bin_means_sql})").alias("mean_histogram"),
            )
        )


class PredictionArchive(StreamJob):
    """Appends new label/prediction pairs to ``predictions`` with an insert-only merge on ``pair_id``.

    Rows are deduplicated against the table rather than streaming state, so replaying from any source is idempotent.
    The ``id_ranges`` table records each folder's min and max ID, so folders outside the incoming range are skipped.
    """

    reads_pictures = False

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.predictions = IncrementalTable(
            spark, f"{out_dir}/predictions", SCHEMAS["prediction_log"]
        )
        self._ranges = UpsertTable(
            spark,
            f"{out_dir}/id_ranges",
            "folder long, lowest long, highest long",
            ["folder"],
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.predictions.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        id_range_exprs = F.min("pair_id").alias("lowest"), F.max("pair_id").alias(
            "highest"
        )
        with cached(batch_df.distinct()) as pairs_df:
            min_id, max_id = pairs_df.agg(*id_range_exprs).first()
            overlap_expr = F.when(
                (F.col("lowest") <= max_id) & (F.col("highest") >= min_id),
                F.col("folder"),
            )
            folders_to_scan, n_folders = (
                self._ranges.read()
                .agg(F.collect_list(overlap_expr), F.count("*"))
                .first()
            )
            stored_df = self.predictions.read_batches(folders_to_scan).filter(
                F.col("pair_id").between(min_id, max_id)
            )
            # Semi join first so Spark can broadcast a small micro-batch and avoid shuffling the stored IDs.
            # Sorting the files lets later scans skip row groups using their min/max statistics.
            new_df = pairs_df.join(
                stored_df.join(pairs_df, "pair_id", "semi"), "pair_id", "anti"
            ).sortWithinPartitions("pair_id")
            written_df = self.predictions.write(new_df, n_folders)
        self._ranges.write(
            written_df.agg(
                F.lit(n_folders).cast("long").alias("folder"), *id_range_exprs
            ),
            n_folders,
        )


def _deduplicate_pairs(stream_df: DataFrame) -> DataFrame:
    return filter_complete_pairs(stream_df).dropDuplicates(["pair_id"])
