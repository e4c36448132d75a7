import numpy as np
import pytest

from pixelweir.operators.idle import find_idle_stops
from pixelweir.operators.metrics import (
    METRICS,
    confusion,
    compute_final_summary,
    summarize,
)
from pixelweir.plans import runs
from tests.tables import collect_rows, read_table_rows

_PREDICTIONS_SCHEMA = "run_id int, batch_no int, label int, prediction int"


def test_macro_averages_include_predicted_only_class(spark):
    predictions_df = spark.createDataFrame(
        [(1, 0, 0, 0), (1, 0, 0, 5), (1, 0, None, 6), (1, 0, 7, None)],
        _PREDICTIONS_SCHEMA,
    )
    assert tuple(
        summarize(confusion(predictions_df)).select(*METRICS).first()
    ) == pytest.approx((0.5, 0.5, 0.25, 1 / 3))


def test_summary_is_empty_for_empty_input(spark):
    assert summarize(
        confusion(spark.createDataFrame([], _PREDICTIONS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("consecutive", [False, True])
@pytest.mark.parametrize("idle_limit", [1, 3])
def test_idle_stops_match_brute_force_reference(spark, consecutive, idle_limit):
    def find_expected_stop(batches: list[int]) -> int:
        idle_count = 0
        for interval in range(batches[0] if consecutive else 0, 20):
            idle_count = (
                idle_count + 1
                if interval not in batches
                else 0 if consecutive else idle_count
            )
            if idle_count == idle_limit:
                return interval

    batches_by_run = {
        run_id: [bit for bit in range(9) if run_id >> bit & 1]
        for run_id in range(1, 2**9)
    }
    predictions_df = spark.createDataFrame(
        [
            (run_id, batch_no, 0, 0)
            for run_id in batches_by_run
            for batch_no in batches_by_run[run_id]
        ],
        _PREDICTIONS_SCHEMA,
    )
    expected = {
        run_id: find_expected_stop(batches)
        for run_id, batches in batches_by_run.items()
    }
    assert (
        dict(find_idle_stops(predictions_df, consecutive, idle_limit).collect())
        == expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_accuracy_quantile_rank_error_is_within_one_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    model_kind_by_run = {
        run["run_id"]: run["model_kind"]
        for run in read_table_rows(input_dir, "job_runs")
    }
    batch_metrics = collect_rows(runs.per_batch_metrics(spark, input_dir))
    quantile_rows = collect_rows(runs.batch_accuracy_quantiles(spark, input_dir))
    assert {row["model_kind"] for row in quantile_rows} == {
        model_kind_by_run.get(batch["run_id"]) for batch in batch_metrics
    } - {None}
    for row in quantile_rows:
        accuracies = np.array(
            [
                batch["accuracy"]
                for batch in batch_metrics
                if model_kind_by_run.get(batch["run_id"]) == row["model_kind"]
            ]
        )
        assert row["n_batches"] == len(accuracies)
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert row[column] in accuracies
            assert (
                np.mean(accuracies < row[column]) - 0.01
                <= quantile
                <= np.mean(accuracies <= row[column]) + 0.01
            )
