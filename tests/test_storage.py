import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from pixelweir.ml.stages import FeatureExtractor, get_model_extractor
from pixelweir.sinks.models import ModelStore
from pixelweir.sinks.tables import (
    IncrementalTable,
    UpsertTable,
    read_output,
    replace_table,
)
from pixelweir.storage import VersionedOutput, create_workspace


def make_pipeline_model(extractor: str) -> PipelineModel:
    return PipelineModel([FeatureExtractor(extractor)])


def test_workspaces_are_unique_paths_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert create_workspace(spark, "job").startswith(checkpoint_dir)
    assert create_workspace(spark, "job") != create_workspace(spark, "job")


def test_create_workspace_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_workspace(mock_spark, "job")


def test_uncommitted_version_is_not_read_or_reused(spark, tmp_path):
    versioned_output = VersionedOutput(spark, f"{tmp_path}/version=")
    with versioned_output.writing() as committed_path:
        pass
    with pytest.raises(RuntimeError), versioned_output.writing() as uncommitted_path:
        os.mkdir(uncommitted_path)
        raise RuntimeError("made-up crash")
    assert versioned_output.newest() == committed_path
    assert VersionedOutput(spark, f"{tmp_path}/version=").reserve() > uncommitted_path


def test_replace_table_preserves_previous_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "images" / "version=draft").mkdir(parents=True)
    (tmp_path / "images" / "notes.txt").write_text("not the job's")
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path), "images")
    assert [
        replace_table(spark.range(n_rows), str(tmp_path), "images").count()
        for n_rows in (5, 4, 3)
    ] == [5, 4, 3]
    assert read_output(spark, str(tmp_path), "images").count() == 3
    assert (tmp_path / "images" / "notes.txt").exists() and (
        tmp_path / "images" / "version=draft"
    ).exists()
    assert [
        len(pq.read_table(backup_dir))
        for backup_dir in sorted(tmp_path.glob("images/_replaced-*"))
    ] == [5, 4]


def test_direct_parquet_read_has_no_duplicates_after_rerun(spark, tmp_path):
    for n_rows in (5, 3):
        replace_table(
            spark.range(n_rows).selectExpr("id", "'train' as split"),
            str(tmp_path),
            "images",
            ["split"],
        )
        IncrementalTable(spark, f"{tmp_path}/landed", "id bigint").write(
            spark.range(n_rows), batch_id=0
        )
    assert (
        spark.read.parquet(f"{tmp_path}/images").count()
        == spark.read.parquet(f"{tmp_path}/landed").count()
        == 3
    )


def test_rewriting_batch_overwrites_only_that_batch(spark, tmp_path):
    table = IncrementalTable(spark, f"{tmp_path}/t[1]*", "id bigint")
    for batch_id, start_id in [(9, 0), (10, 10), (9, 20)]:
        table.write(spark.range(start_id, start_id + 2), batch_id)
    assert sorted(row.id for row in table.read().collect()) == [10, 11, 20, 21]
    assert sorted(row.id for row in table.read_batches([9]).collect()) == [20, 21]


def test_model_store_loads_last_reserved_version_and_cleans_up_only_its_own(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the store's")
    ModelStore(spark, str(tmp_path)).save(make_pipeline_model("hog"))
    store = ModelStore(spark, str(tmp_path))
    *earlier_versions, latest_version = (store.reserve() for _ in range(5))
    store.save(make_pipeline_model("lbp"), latest_version)
    for version in earlier_versions:
        store.save(make_pipeline_model("glcm"), version)
    assert get_model_extractor(ModelStore(spark, str(tmp_path)).load()) == "lbp"
    assert sorted(os.listdir(tmp_path)) == [
        "notes.txt",
        *(f"version={version:08d}" for version in (0, 3, 4, 5)),
    ]


def test_upserts_remain_correct_after_compaction_and_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "WHOLE_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    assert table.read().isEmpty()
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 6, 7]:
        updates = {batch_id: batch_id, -1: batch_id}
        table.write(spark.createDataFrame(updates.items(), table.schema), batch_id)
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(os.listdir(tmp_path)) == 4
