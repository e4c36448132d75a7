"""Tests for how streaming jobs handle late data, duplicates, restarts and crashes."""

import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pixelweir.jobs.learning import train
from pixelweir.plans import features_sql, runs_sql
from pixelweir.sinks.models import ModelStore
from pixelweir.sinks.tables import UpsertTable
from pixelweir.sources.streams import create_file_stream_reader
from pixelweir.sources.tables import SCHEMAS
from pixelweir.streaming import monitoring
from pixelweir.streaming.job import StreamJob
from tests.pictures import to_json_line, make_record, make_striped_image
from tests.tables import to_arrow_table, assert_same_table, at, run_sql, read_table_rows


class StreamInputDirectory:
    """Input directory for a file stream. Each ``deliver`` call writes its rows to a new Parquet file."""

    def __init__(self, spark, folder, name: str):
        folder.mkdir()
        self.stream = create_file_stream_reader(
            spark, SCHEMAS[name], files_per_trigger=1
        ).parquet(str(folder))
        self._name = name
        self._files = (folder / f"{file_index}.parquet" for file_index in count())

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(to_arrow_table(self._name, rows), next(self._files))


@pytest.fixture(autouse=True)
def frequent_rewrites(monkeypatch):
    """Rewrite upsert tables on the third micro-batch, so that both incremental and full writes are exercised."""
    monkeypatch.setattr(UpsertTable, "WHOLE_EVERY", 2)


def crash_before_commit(job: StreamJob, stream_df) -> None:
    """Fail between a micro-batch's writes and its commit, so that the batch is replayed on restart."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain(stream_df)


def make_wire_line_row(
    line_id: int, seconds: float, *labels: int, image_class: int | None = None
) -> tuple:
    records = [
        make_record(
            make_striped_image(label if image_class is None else image_class, line_id),
            label,
        )
        for label in labels
    ]
    return line_id, 1, "train", at(seconds), to_json_line(*records)


def load_saved_labels(spark, save_path: str) -> list[int]:
    return ModelStore(spark, save_path).load().stages[-1].getOrDefault("labels")


@pytest.mark.parametrize(
    ("job_type", "source", "table", "statement"),
    [
        (
            monitoring.RunConfusion,
            "prediction_log",
            "table",
            runs_sql.CONFUSION_WITH_BATCH_RANGE,
        ),
        (
            monitoring.BatchMetrics,
            "prediction_log",
            "metrics",
            runs_sql.TIMED_BATCH_METRICS,
        ),
        (
            monitoring.PredictionArchive,
            "prediction_log",
            "predictions",
            runs_sql.DISTINCT_PREDICTIONS,
        ),
        (monitoring.CurrentModels, "model_saves", "table", runs_sql.CURRENT_MODELS),
        (
            monitoring.ClassTextures,
            "image_records",
            "table",
            features_sql.CLASS_LBP_MEANS,
        ),
    ],
    ids=["confusion", "batch metrics", "archive", "current models", "class textures"],
)
def test_summaries_match_reference_after_crash_and_out_of_order_input(
    spark, odd_dir, tmp_path, job_type, source, table, statement
):
    rows = [tuple(row.values()) for row in reversed(read_table_rows(odd_dir, source))]
    stream_input = StreamInputDirectory(spark, tmp_path / "in", source)
    out_dir = f"{tmp_path}/out"
    stream_input.deliver(*rows[0::3])
    job_type(spark, out_dir).drain(stream_input.stream)
    assert not getattr(job_type(spark, out_dir), table).read().isEmpty()

    stream_input.deliver(*rows[1::3])
    crash_before_commit(job_type(spark, out_dir), stream_input.stream)
    stream_input.deliver(*rows[2::3])
    job = job_type(spark, out_dir)
    job.drain(stream_input.stream)
    assert_same_table(getattr(job, table).read().toArrow(), run_sql(odd_dir, statement))


def test_archive_deduplicates_redelivered_rows(spark, tmp_path):
    stream_input = StreamInputDirectory(spark, tmp_path / "in", "prediction_log")
    job = monitoring.PredictionArchive(spark, str(tmp_path))
    prediction_rows = [(1, 1, 0, at(0), None, 1), (2, 1, 0, at(0), 1, 1)]
    for batch_rows in (prediction_rows, [], prediction_rows):
        stream_input.deliver(*batch_rows)
    job.drain(stream_input.stream)
    assert sorted(row.pair_id for row in job.predictions.read().collect()) == [1, 2]


def test_archive_prunes_batch_partitions_by_id_range(spark, tmp_path, monkeypatch):
    job = monitoring.PredictionArchive(spark, str(tmp_path))
    scanned_batch_ids = []
    original_read_batches = job.predictions.read_batches
    monkeypatch.setattr(
        job.predictions,
        "read_batches",
        lambda batch_ids: scanned_batch_ids.append(sorted(batch_ids))
        or original_read_batches(batch_ids),
    )
    for batch_id, pair_ids in enumerate([(1, 9), (10, 19), (20, 29), (12, 19)]):
        job.store(
            spark.createDataFrame(
                to_arrow_table(
                    "prediction_log",
                    [(pair_id, 1, 0, at(0), 1, 1) for pair_id in pair_ids],
                )
            ),
            batch_id,
        )
    assert (
        scanned_batch_ids == [[], [], [], [1]] and job.predictions.read().count() == 7
    )
