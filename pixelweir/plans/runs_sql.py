"""DuckDB reference SQL for the run history queries, used by the tests to verify their results."""

from pixelweir.plans.folders_sql import CLASSES_CTE

_PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT ON (pair_id) *, (label = prediction)::INT AS hit
    FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL
)"""


def _build_per_class_sql(source: str, group_keys: str) -> str:
    return f"""
SELECT {group_keys}, class_label,
       count(*) FILTER (label = class_label) AS n_actual,
       count(*) FILTER (prediction = class_label) AS n_predicted,
       count(*) FILTER (label = prediction) AS n_hits,
       if(n_predicted = 0, 0, n_hits / n_predicted) AS class_precision,
       if(n_actual = 0, 0, n_hits / n_actual) AS class_recall,
       2 * n_hits / (n_predicted + n_actual) AS class_f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_label FROM {source})
GROUP BY {group_keys}, class_label"""


def _build_summary_sql(source: str, group_keys: str) -> str:
    return f"""
SELECT {group_keys}, sum(n_actual)::BIGINT AS n_rows, sum(n_hits) / sum(n_actual) AS accuracy,
       avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall, avg(class_f1) AS macro_f1
FROM ({_build_per_class_sql(source, group_keys)})
GROUP BY {group_keys}"""


def _build_stop_report_sql(stop_batches_sql: str) -> str:
    return f"""
WITH {_PAIRS_CTE},
batches AS (SELECT DISTINCT run_id, batch_no::BIGINT AS batch_no FROM pairs WHERE batch_no >= 0),
stopped AS (
    SELECT *, batch_no < stop_batch_no AS in_time FROM pairs JOIN ({stop_batches_sql}) USING (run_id) WHERE batch_no >= 0
),
counts AS (
    SELECT run_id, stop_batch_no, count(DISTINCT batch_no) FILTER (in_time) AS n_batches,
           count(*) FILTER (in_time) AS n_rows, count(*) FILTER (NOT in_time) AS n_missed
    FROM stopped GROUP BY ALL
)
SELECT counts.*, summary.* EXCLUDE (run_id, n_rows)
FROM counts LEFT JOIN ({_build_summary_sql("stopped WHERE in_time", "run_id")}) summary USING (run_id)"""


OPTION_PROBLEMS = """
SELECT run_id, option_name, if(given_value IS NULL, 'missing', 'invalid') AS problem, given_value
FROM (
    SELECT run_id,
           unnest(['run_mode', 'model_kind', 'save_path', 'batch_size',
                   'extractor', 'label_mode', 'color_mode', 'interpolation']) AS option_name,
           unnest([run_mode, model_kind, save_path, batch_size::TEXT,
                   extractor, label_mode, color_mode, interpolation]) AS given_value,
           unnest([run_mode IN ('train', 'predict'), model_kind IN ('rf', 'svm'), save_path <> '', batch_size >= 1,
                   coalesce(extractor IN ('hog', 'lbp', 'glcm', 'gabor', 'sift'), true),
                   coalesce(label_mode IN ('int', 'binary', 'categorical'), true),
                   coalesce(color_mode IN ('rgb', 'grayscale'), true),
                   coalesce(interpolation IN ('nearest', 'bilinear'), true)]) AS is_fine
    FROM job_runs
)
WHERE is_fine IS NOT TRUE
"""

CONFUSION_COUNTS = f"""
WITH {_PAIRS_CTE}
SELECT run_id, label, prediction, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM pairs GROUP BY run_id, label, prediction
"""

CONFUSION_WITH_BATCH_RANGE = f"""
WITH {_PAIRS_CTE}
SELECT run_id, label, prediction, count(*) AS n_pairs,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM pairs GROUP BY ALL
"""

PER_CLASS_METRICS = f"WITH {_PAIRS_CTE} {_build_per_class_sql('pairs', 'run_id')}"

PER_BATCH_METRICS = (
    f"WITH {_PAIRS_CTE} {_build_summary_sql('pairs', 'run_id, batch_no')}"
)

TIMED_BATCH_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT run_id, batch_no, n_rows, last_scored_at, accuracy, macro_precision, macro_recall, macro_f1
FROM ({_build_summary_sql("pairs", "run_id, batch_no")})
JOIN (SELECT run_id, batch_no, max(scored_at) AS last_scored_at FROM pairs GROUP BY ALL) USING (run_id, batch_no)
"""

FINAL_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT * FROM (SELECT run_id, count(DISTINCT batch_no) AS n_batches FROM pairs GROUP BY ALL)
JOIN ({_build_summary_sql("pairs", "run_id")}) USING (run_id)
"""

RUNNING_METRICS = f"""
WITH {_PAIRS_CTE},
so_far AS (
    SELECT batches.*, label, prediction
    FROM (SELECT DISTINCT run_id, batch_no FROM pairs) batches
    JOIN pairs ON pairs.run_id = batches.run_id AND pairs.batch_no <= batches.batch_no
)
{_build_summary_sql("so_far", "run_id, batch_no")}
"""

MODEL_LEADERBOARD = f"""
SELECT model_kind, coalesce(extractor, 'hog') AS extractor, count(*) AS n_runs, sum(n_rows)::BIGINT AS n_rows,
       avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_macro_f1,
       first(run_id ORDER BY accuracy DESC, run_id) AS best_run_id, max(accuracy) AS best_accuracy
FROM ({FINAL_METRICS}) JOIN job_runs USING (run_id)
WHERE run_mode = 'predict' AND split = 'test' AND model_kind IS NOT NULL
GROUP BY ALL
"""

COLLAPSED_RUNS = f"""
WITH {_PAIRS_CTE}
SELECT run_id, min(prediction) AS prediction, count(*) AS n_rows, count(DISTINCT label) AS n_labels,
       avg(hit) AS accuracy, max(of_label) / count(*) AS majority_accuracy
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, label) AS of_label FROM pairs) counted
GROUP BY run_id
HAVING count(DISTINCT counted.prediction) = 1 AND count(DISTINCT label) > 1
"""

ACCURACY_BY_CLASS_NAME = f"""
WITH {_PAIRS_CTE}, {CLASSES_CTE}
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (actual.class_name IS NULL OR predicted.class_name IS NULL) AS n_unnamed,
       avg(hit) AS number_accuracy,
       count(*) FILTER (actual.class_name = predicted.class_name) / count(*) AS name_accuracy
FROM pairs JOIN job_runs USING (run_id)
LEFT JOIN classes actual ON actual.split = coalesce(job_runs.split, 'train') AND actual.label = pairs.label
LEFT JOIN classes predicted ON predicted.split = 'train' AND predicted.label = prediction
GROUP BY run_id
"""

LOADED_MODELS = """
SELECT runs.run_id, save_id, saves.run_id AS train_run_id, batch_no AS train_batch_no, n_rows AS train_rows
FROM job_runs runs
LEFT JOIN model_saves saves ON saves.save_path = runs.save_path AND saved_at <= started_at
WHERE run_mode = 'predict'
QUALIFY row_number() OVER (PARTITION BY runs.run_id ORDER BY saved_at DESC, save_id DESC) = 1
"""

CURRENT_MODELS = """
SELECT save_path, save_id, run_id, batch_no, saved_at, n_rows, count(*) OVER (PARTITION BY save_path) AS n_saves
FROM (SELECT DISTINCT * FROM model_saves)
QUALIFY row_number() OVER (PARTITION BY save_path ORDER BY saved_at DESC, save_id DESC) = 1
"""

DISTINCT_PREDICTIONS = "SELECT DISTINCT * FROM prediction_log"

# The third idle interval has batch number 2, plus one for each batch preceded by fewer than three idle intervals.
REPORTS_AT_THIRD_IDLE = _build_stop_report_sql("""
SELECT run_id, 2 + count(*) FILTER (empty_before < 3) AS stop_batch_no
FROM (
    SELECT run_id, batch_no + 1 - row_number() OVER (PARTITION BY run_id ORDER BY batch_no) AS empty_before
    FROM batches
)
GROUP BY run_id""")

REPORTS_AT_THREE_IDLE_IN_A_ROW = _build_stop_report_sql("""
SELECT run_id, min(batch_no) + 3 AS stop_batch_no
FROM (SELECT *, lead(batch_no) OVER (PARTITION BY run_id ORDER BY batch_no) AS next_no FROM batches)
WHERE next_no IS NULL OR next_no > batch_no + 3
GROUP BY run_id""")
