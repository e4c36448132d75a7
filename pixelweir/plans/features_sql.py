"""DuckDB reference SQL used to test the feature queries. Features are computed pixel by pixel."""

BATCH_START = "to_timestamp(floor(epoch(received_at) / 5) * 5)"

IMAGES_CTE = """
images AS (
    SELECT * FROM image_records
    WHERE len(image) = 3072 AND list_count(image) = 3072 AND list_min(image) >= 0 AND list_max(image) <= 255
)"""

_COLORS_CTE = f"""{IMAGES_CTE},
colors AS (SELECT record_id, unnest(range(3072)) AS place, unnest(image)::INT AS value FROM images)"""

_PIXELS_CTE = f"""{_COLORS_CTE},
pixels AS MATERIALIZED (
    SELECT record_id, place // 96 AS y, place // 3 % 32 AS x,
           ((sum(value * [4899, 9617, 1868][place % 3 + 1]) + 8192) // 16384)::INT AS level
    FROM colors GROUP BY ALL
)"""

_CELLS_CTE = f"""{_PIXELS_CTE},
gradients AS (
    SELECT record_id, (y // 8)::INT AS cell_row, (x // 8)::INT AS cell_col,
           coalesce(lead(level) OVER down - lag(level) OVER down, 0) AS gy,
           coalesce(lead(level) OVER across - lag(level) OVER across, 0) AS gx
    FROM pixels
    WINDOW down AS (PARTITION BY record_id, x ORDER BY y), across AS (PARTITION BY record_id, y ORDER BY x)
),
cells AS (
    SELECT record_id, cell_row, cell_col, bin,
           sum(if(floor((degrees(atan2(gy, gx)) + 180) % 180 / 20) = bin, sqrt(gx * gx + gy * gy), 0)) / 64
               AS strength
    FROM (SELECT *, unnest(range(9)) AS bin FROM gradients) GROUP BY ALL
)"""

_PATTERNS_CTE = f"""{_PIXELS_CTE},
points AS (
    SELECT *, y - round(sin(turn * pi() / 4), 5)::DECIMAL(6, 5) AS at_y,
              x + round(cos(turn * pi() / 4), 5)::DECIMAL(6, 5) AS at_x
    FROM (SELECT * REPLACE (y::SMALLINT AS y, x::SMALLINT AS x), unnest(range(8)) AS turn FROM pixels)
),
corners AS (
    SELECT *, floor(at_y)::SMALLINT + unnest([0, 0, 1, 1]) AS corner_y,
              floor(at_x)::SMALLINT + unnest([0, 1, 0, 1]) AS corner_x
    FROM points
),
bits AS (
    SELECT c.record_id, c.y, c.x, turn,
           sum((1 - abs(at_y - corner_y)) * (1 - abs(at_x - corner_x)) * coalesce(p.level, 0)) >= min(c.level) AS bit
    FROM corners c LEFT JOIN pixels p ON p.record_id = c.record_id AND p.y = corner_y AND p.x = corner_x
    GROUP BY ALL
),
codes AS (
    SELECT record_id,
           if(len([1 FOR i IN range(8) IF ring[i + 1] <> ring[(i + 1) % 8 + 1]]) <= 2, list_sum(ring), 9) AS code
    FROM (SELECT record_id, list(bit::INT ORDER BY turn) AS ring FROM bits GROUP BY record_id, y, x)
),
patterns AS (
    SELECT record_id, bin, avg((least(code, 8) = bin)::INT) AS share
    FROM (SELECT *, unnest(range(9)) AS bin FROM codes) GROUP BY ALL
)"""

_NEIGHBORS_CTE = f"""{_PIXELS_CTE},
neighbors AS (
    SELECT a.record_id, angle, a.level AS i, b.level AS j
    FROM (
        SELECT *, unnest([0, 45, 90, 135]) AS angle, unnest([0, 1, 1, 1]) AS dy, unnest([1, 1, 0, -1]) AS dx
        FROM pixels
    ) a
    JOIN pixels b ON b.record_id = a.record_id AND b.y = a.y + dy AND b.x = a.x + dx
)"""

GRAY_IMAGES = f"""
WITH {_PIXELS_CTE}
SELECT record_id, label, list(level::SMALLINT ORDER BY y, x) AS gray
FROM pixels JOIN images USING (record_id) GROUP BY ALL
"""

CHANNEL_MOMENTS = f"""
WITH {_COLORS_CTE}
SELECT record_id, flatten(list(moments ORDER BY channel)) AS features
FROM (SELECT record_id, place % 3 AS channel, [avg(value), var_pop(value)] AS moments FROM colors GROUP BY ALL)
GROUP BY ALL
"""

HOG_CELL_HISTOGRAMS = f"""
WITH {_CELLS_CTE}
SELECT record_id, cell_row, cell_col, list(strength ORDER BY bin) AS strengths FROM cells GROUP BY ALL
"""

HOG_FEATURES = f"""
WITH {_CELLS_CTE},
blocks AS (
    SELECT * FROM (SELECT *, unnest(range(9)) AS block FROM cells)
    WHERE cell_row - block // 3 IN (0, 1) AND cell_col - block % 3 IN (0, 1)
),
capped AS (
    SELECT *, least(strength / sqrt(sum(strength ^ 2) OVER (PARTITION BY record_id, block) + 1e-10), 0.2) AS part
    FROM blocks
),
scaled AS (SELECT *, part / sqrt(sum(part ^ 2) OVER (PARTITION BY record_id, block) + 1e-10) AS value FROM capped)
SELECT record_id, list(value ORDER BY block, cell_row, cell_col, bin) AS features FROM scaled GROUP BY ALL
"""

LBP_FEATURES = f"""
WITH {_PATTERNS_CTE}
SELECT record_id, list(share ORDER BY bin) AS features FROM patterns GROUP BY ALL
"""

CLASS_LBP_MEANS = f"""
WITH {_PATTERNS_CTE}
SELECT split, batch_start, label, n_rows, list(share ORDER BY bin) AS mean_histogram
FROM (
    SELECT split, {BATCH_START} AS batch_start, label, bin, count(*) AS n_rows, avg(share) AS share
    FROM patterns JOIN images USING (record_id) WHERE label >= 0 GROUP BY ALL
)
GROUP BY ALL
"""

GLCM_FEATURES = f"""
WITH {_NEIGHBORS_CTE},
counts AS (
    SELECT record_id, angle, i, j, count(*) AS n
    FROM (FROM neighbors UNION ALL SELECT record_id, angle, j, i FROM neighbors) GROUP BY ALL
),
matrix AS (
    SELECT *, n / sum(n) OVER one AS p, sum(n * i) OVER one / sum(n) OVER one AS mean
    FROM counts WINDOW one AS (PARTITION BY record_id, angle)
),
properties AS (
    SELECT record_id, angle,
           [sum(p * (i - j) ^ 2), sum(p * abs(i - j)), sum(p / (1 + (i - j) ^ 2)), sum(p * p), sqrt(sum(p * p)),
            if(min(i) = max(i), 1, sum(p * (i - mean) * (j - mean)) / sum(p * (i - mean) ^ 2))] AS six
    FROM matrix GROUP BY ALL
)
SELECT record_id, list(value ORDER BY property, angle) AS features
FROM (SELECT *, unnest(six) AS value, unnest(range(6)) AS property FROM properties) GROUP BY ALL
"""

GLCM_CLASS_COUNTS = f"""
WITH {_NEIGHBORS_CTE}
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY label, angle) / if(level_low = level_high, 1, 2) AS share
FROM (
    SELECT label, angle, least(i, j) AS level_low, greatest(i, j) AS level_high, count(*) AS n_pairs
    FROM neighbors JOIN images USING (record_id) WHERE label >= 0 GROUP BY ALL
)
"""
