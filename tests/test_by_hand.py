"""Tests that check reports against hand-computed results on tiny tables. The malformed lines are synthetic."""

import pytest

from pixelweir.plans import features, runs
from tests.pictures import (
    SIMPLE_GRAY_IMAGES,
    flatten_image,
    gray_to_rgb,
    to_json_line,
    make_noise_image,
    make_record,
)
from tests.tables import at, collect_rows, write_tables


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    def make_job_run(
        run_id,
        mode="predict",
        model="rf",
        extractor=None,
        batch_size=32,
        color_mode=None,
    ):
        return (
            run_id,
            at(0),
            mode,
            model,
            extractor,
            "test",
            batch_size,
            None,
            color_mode,
            None,
            "path",
        )

    predictions = [
        (1, 0, 0),
        (1, 0, 0),
        (1, 1, 1),
        (1, 1, 2),
        (2, 0, 1),
        (2, 0, 1),
        (2, 0, 1),
        (2, 1, 1),
        (2, None, 0),
    ]
    log_rows = [
        (i, run, 0, at(0), label, prediction)
        for i, (run, label, prediction) in enumerate(predictions)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by hand"),
        class_folders=[
            ("train", "a"),
            ("train", "b"),
            ("train", "c"),
            ("test", "a"),
            ("test", "c"),
            ("test", "d"),
        ],
        job_runs=[
            make_job_run(1),
            make_job_run(2, extractor="hog"),
            make_job_run(3, "Train", None, batch_size=0, color_mode="rgb "),
        ],
        prediction_log=[*log_rows, log_rows[3]],
        wire_lines=[
            (
                1,
                7,
                "train",
                at(0),
                to_json_line(
                    make_record(make_noise_image(1), 0),
                    make_record(make_noise_image(2), 1),
                    make_record(make_noise_image(3), -1),
                ),
            ),
            (2, 7, "train", at(4.9), "link lost"),
            (3, 7, "train", at(15), to_json_line(make_record(make_noise_image(1), 0))),
            (4, 8, "test", at(16), "{}"),
        ],
        image_records=[
            (
                1,
                7,
                "train",
                at(0),
                flatten_image(gray_to_rgb(SIMPLE_GRAY_IMAGES["vertical step"])),
                4,
            )
        ],
    )
    return lambda query: sorted(
        tuple(row.values()) for row in collect_rows(query(spark, data_dir))
    )


def test_model_leaderboard(result_of):
    # Run 1 has F1 scores 1, 2/3 and 0; run 2 has 0 and 2/5.
    (row,) = result_of(runs.model_leaderboard)
    assert row == ("rf", "hog", 2, 8, 0.5, pytest.approx((5 / 9 + 1 / 5) / 2), 1, 0.75)


def test_collapsed_runs(result_of):
    assert result_of(runs.collapsed_runs) == [(2, 1, 4, 2, 0.25, 0.75)]


def test_accuracy_by_class_name(result_of):
    # Class "c" has label 1 in the test split and label 2 in the train split.
    assert result_of(runs.accuracy_by_class_name) == [
        (1, 4, 0, 0.75, 0.75),
        (2, 4, 0, 0.25, 0.0),
    ]


def test_reports_invalid_and_missing_run_options(result_of):
    assert [
        (row[0], row[1], set(row[2:])) for row in result_of(runs.validate_run_options)
    ] == [
        (3, "batch_size", {"invalid", "0"}),
        (3, "color_mode", {"invalid", "rgb "}),
        (3, "model_kind", {"missing", None}),
        (3, "run_mode", {"invalid", "Train"}),
    ]


def test_glcm_class_counts_for_step_edge(result_of):
    # Each of the 32 rows has 15 dark pairs, one spanning the edge and 15 bright pairs; no vertical pair spans the edge.
    assert [
        row[1:] for row in result_of(features.glcm_class_counts) if row[1] in (0, 90)
    ] == [
        (0, 0, 0, 480, 15 / 31),
        (0, 0, 255, 32, 1 / 62),
        (0, 255, 255, 480, 15 / 31),
        (90, 0, 0, 496, 0.5),
        (90, 255, 255, 496, 0.5),
    ]


def test_hog_cell_histograms_for_step_edge(result_of):
    # Columns 15 and 16 have a gradient of 255 at 0 degrees, in 8 of a cell's 64 pixels.
    assert result_of(features.hog_cell_histograms) == [
        (1, row, column, [255 / 8 * (column in (1, 2))] + [0] * 8)
        for row in range(4)
        for column in range(4)
    ]
