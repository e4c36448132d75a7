"""DuckDB reference SQL used to test the queries on JSON batch lines."""

from pixelweir.plans.features_sql import BATCH_START, IMAGES_CTE

_RECORDS_CTE = f"""
lines AS MATERIALIZED (
    SELECT * EXCLUDE (payload), {BATCH_START} AS batch_start,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS batch
    FROM wire_lines
),
members AS MATERIALIZED (
    SELECT line_id, record_key, arg_max(record, place) AS record
    FROM (
        SELECT line_id, unnest(json_keys(batch)) AS record_key, unnest(json_extract(batch, '$.*')) AS record,
               unnest(range(len(json_keys(batch)))) AS place
        FROM lines
    )
    GROUP BY ALL
),
records AS MATERIALIZED (
    SELECT line_id, record_key, numbers,
           CASE WHEN json_keys(record) <> list_append(['feature-' || i FOR i IN range(3072)], 'label')
                    THEN 'bad_shape'
                WHEN len([n FOR n IN numbers[:3072] IF n BETWEEN 0 AND 255 AND n = floor(n)]) < 3072
                    THEN 'bad_pixel'
                WHEN len([n FOR n IN numbers[3073:] IF n BETWEEN 0 AND 2147483647 AND n = floor(n)]) < 1
                    THEN 'bad_label'
           END AS reason
    FROM (SELECT *, [try_cast(v::TEXT AS DOUBLE) FOR v IN json_extract(record, '$.*')] AS numbers FROM members)
)"""

DECODED_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT line_id, record_key, split, numbers[3073]::INT AS label,
       list_select(numbers, [i % 3 * 1024 + i // 3 + 1 FOR i IN range(3072)])::SMALLINT[] AS image
FROM records JOIN lines USING (line_id) WHERE reason IS NULL
"""

WIRE_REJECTS = f"""
WITH {_RECORDS_CTE}
SELECT line_id, record_key, reason FROM records WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, '', 'bad_line' FROM lines WHERE batch IS NULL
"""

MICRO_BATCH_SIZES = f"""
WITH {_RECORDS_CTE}
SELECT split, batch_start, count(DISTINCT line_id) AS n_lines, count(record_key) AS n_records,
       count(DISTINCT numbers[3073]) AS n_labels,
       coalesce((epoch(batch_start) - lag(epoch(batch_start)) OVER (PARTITION BY split ORDER BY batch_start)) / 5 - 1,
                0)::BIGINT AS idle_before
FROM lines LEFT JOIN (FROM records WHERE reason IS NULL) USING (line_id)
GROUP BY split, batch_start
"""

SENDER_WIRE_HEALTH = f"""
WITH {_RECORDS_CTE}
SELECT sender_id, count(DISTINCT line_id) AS n_lines, count(*) FILTER (is_bad) AS n_bad_lines,
       count(record_key) - count(reason) AS n_valid, count(reason) AS n_invalid,
       count(reason) / nullif(count(record_key), 0) AS invalid_share, max(received_at) AS last_received_at
FROM (SELECT *, batch IS NULL AS is_bad FROM lines) LEFT JOIN records USING (line_id)
GROUP BY sender_id
"""

ENCODED_BATCHES = f"""
WITH {IMAGES_CTE},
texts AS (
    SELECT split, record_id, label,
           string_agg(printf('"feature-%d": %d', feature, value), ', ' ORDER BY feature) AS features
    FROM (SELECT *, unnest(image) AS value, unnest([i % 3 * 1024 + i // 3 FOR i IN range(3072)]) AS feature FROM images)
    WHERE label >= 0 GROUP BY ALL
),
batches AS (
    SELECT split, place // 32 AS batch_no, count(*)::INT AS n_records, min(record_id) AS first_record_id,
           '{{' || string_agg(printf('"%d": {{%s, "label": %d}}', place % 32, features, label), ', ' ORDER BY place)
               || '}}' AS line
    FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY record_id) - 1 AS place FROM texts)
    GROUP BY ALL
)
SELECT * EXCLUDE (line), length(line) AS n_chars, sha256(line) AS line_sha256 FROM batches
"""
