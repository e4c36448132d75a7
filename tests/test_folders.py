import numpy as np
import pytest
from pyspark.errors import PySparkException

from pixelweir.jobs.ingest import ingest_images
from pixelweir.options import LoaderOptions
from pixelweir.sinks.tables import read_output
from pixelweir.sources.folder import read_class_folders, read_image_files
from pixelweir.sources.tables import read_table
from tests.pictures import make_noise_image, encode_png


def tensor_to_image(tensor: list[int]) -> np.ndarray:
    return np.reshape(tensor, (-1, 32, 32)).transpose(1, 2, 0)


def test_strict_ingest_fails_on_corrupt_file_and_preserves_existing_table(
    spark, odd_dir, tmp_path
):
    files_df = read_table(spark, odd_dir, "image_files")
    class_folders_df = read_table(spark, odd_dir, "class_folders")
    valid_df = files_df.filter(
        "startswith(file_path, 'test/') or file_path = 'top.png'"
    )
    ingest_images(valid_df, class_folders_df, str(tmp_path), strict=True)
    with pytest.raises(PySparkException, match="unreadable: train/banded/cut.png"):
        ingest_images(
            files_df.filter("endswith(file_path, 'cut.png')"),
            class_folders_df,
            str(tmp_path),
            strict=True,
        )
    assert read_output(spark, str(tmp_path), "images").count() == 6


def test_ingest_ignores_files_added_after_listing(spark, tmp_path):
    class_dir = tmp_path / "tree" / "train" / "ringed"
    class_dir.mkdir(parents=True)
    (class_dir / "early.png").write_bytes(encode_png(make_noise_image(1)))
    source_dfs = read_image_files(spark, f"{tmp_path}/tree"), read_class_folders(
        spark, f"{tmp_path}/tree"
    )
    (class_dir / "late.png").write_bytes(encode_png(make_noise_image(2)))
    assert [
        row.file_path for row in ingest_images(*source_dfs, f"{tmp_path}/out").collect()
    ] == ["train/ringed/early.png"]
    assert read_output(spark, f"{tmp_path}/out", "rejects").isEmpty()


def test_images_can_be_loaded_without_labels(spark, odd_dir, tmp_path):
    files_df = read_table(spark, odd_dir, "image_files")
    class_folders_df = read_table(spark, odd_dir, "class_folders")
    assert (
        "label"
        not in ingest_images(
            files_df, class_folders_df, str(tmp_path), LoaderOptions(label_mode=None)
        ).columns
    )


@pytest.mark.parametrize(
    "options",
    [
        {"label_mode": "Int"},
        {"color_mode": "gray"},
        {"interpolation": "cubic"},
        {"width": 0},
    ],
)
def test_rejects_invalid_loader_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        LoaderOptions(**options)
