"""DuckDB reference SQL used to test the folder queries."""

CLASSES_CTE = """
classes AS (
    SELECT split, class_name,
           (row_number() OVER (PARTITION BY split ORDER BY class_name) - 1)::INT AS label,
           count(*) OVER (PARTITION BY split) AS n_classes
    FROM (SELECT DISTINCT split, class_name FROM class_folders)
)"""

_SAMPLES_CTE = f"""{CLASSES_CTE},
samples AS (
    SELECT file_path, size_bytes, classes.*
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM image_files)
    JOIN classes ON split = segments[1] AND class_name = segments[-2]
    WHERE len(segments) >= 3 AND lower(right(file_path, 3)) IN ('png', 'jpg')
)"""

CLASS_INDEX = f"""
WITH {_SAMPLES_CTE}
SELECT split, class_name, classes.label, count(file_path) AS n_samples
FROM classes LEFT JOIN samples USING (split, class_name)
GROUP BY ALL
"""

CLASS_INDEX_CONFLICTS = f"""
WITH {CLASSES_CTE},
others AS (SELECT * FROM classes WHERE split <> 'train'),
expected AS (
    SELECT unnest((SELECT list(DISTINCT split) FROM others)) AS split, class_name, label AS train_label
    FROM classes WHERE classes.split = 'train'
)
SELECT split, class_name, label, train_label,
       CASE WHEN label IS NULL THEN 'missing' WHEN train_label IS NULL THEN 'extra' ELSE 'shifted' END AS problem
FROM others FULL JOIN expected USING (split, class_name)
WHERE label IS DISTINCT FROM train_label
"""

LABELLED_SAMPLES = f"""
WITH {_SAMPLES_CTE}
SELECT file_path, split, class_name, label, size_bytes FROM samples
"""

LABEL_ENCODINGS = f"""
WITH {_SAMPLES_CTE}
SELECT file_path, label, label::FLOAT AS label_binary,
       [(number = label)::FLOAT FOR number IN range(n_classes)] AS label_one_hot
FROM samples
"""

SPLIT_BATCH_COUNTS = f"""
SELECT split, count(*) AS n_classes, count(*) FILTER (size = 0) AS n_empty_classes,
       sum(size)::BIGINT AS n_samples, ceil(sum(size) / 32)::BIGINT AS n_batches,
       (n_samples - 32 * greatest(n_batches - 1, 0))::INT AS last_batch_size
FROM (SELECT split, n_samples AS size FROM ({CLASS_INDEX}))
GROUP BY split
"""
