"""DuckDB reference SQL for the ``balance`` queries and the dataset built from the feeds."""

from sensorframe.queries.feeds_sql import POSITIONS_CTE
from sensorframe.queries.windows_sql import build_channel_arrays_sql, build_windows_cte

# ``classes`` has three rows per subject in either feed; ``copies`` has one row per example.
COUNTS_CTE = f"""{build_windows_cte("fused")},
windows AS (SELECT DISTINCT subject_id, label, record_id, window_idx FROM window_samples),
balanced AS (
    SELECT subject_id FROM subject_splits WHERE split_name IN ('train', 'validation')
    EXCEPT
    SELECT subject_id FROM subject_splits WHERE split_name = 'test'),
histogram AS (
    SELECT subject_id, label, count(window_idx) AS n, max(n) OVER (PARTITION BY subject_id) AS largest
    FROM (SELECT DISTINCT subject_id, unnest([0, 1, 2]) AS label FROM (SELECT subject_id FROM positions))
    LEFT JOIN windows USING (subject_id, label)
    GROUP BY subject_id, label),
classes AS (
    SELECT *, IF(subject_id IN (FROM balanced) AND n > 0, largest // nullif(n, 0), 1) AS factor FROM histogram),
copies AS (
    SELECT windows.*, unnest(range(factor))::INT AS copy_idx FROM windows JOIN classes USING (subject_id, label))
"""

WINDOW_COUNTS = f"""{build_windows_cte("fused")}
SELECT subject_id, label, record_id,
       count(DISTINCT sample_idx) AS n_samples,
       count(DISTINCT window_idx) AS n_windows,
       count(*) FILTER (window_idx IS NULL) AS n_unused
FROM fused LEFT JOIN window_samples USING (subject_id, label, record_id, sample_idx)
GROUP BY ALL"""

WINDOW_YIELD = f"""
WITH {POSITIONS_CTE},
typed AS (
    SELECT trim(coalesce(window_size, '1200'), ' ') AS size, trim(coalesce(overlap, '600'), ' ') AS shared
    FROM training_runs),
settings AS (
    SELECT DISTINCT try_cast(size AS INT) AS window_size, try_cast(shared AS INT) AS overlap,
           window_size > 0 AND overlap < window_size AS is_valid, unnest([0, 1, 2]) AS label
    FROM typed
    WHERE regexp_full_match(size, '-?[0-9]{{1,9}}') AND regexp_full_match(shared, '-?[0-9]{{1,9}}')),
stretches AS (
    SELECT subject_id, label, record_id, sample_idx,
           sample_idx - row_number() OVER (PARTITION BY subject_id, label, record_id ORDER BY sample_idx)
               AS stretch
    FROM fused),
starts AS (
    SELECT *,
           max(sample_idx) OVER (PARTITION BY subject_id, label, record_id, stretch) - sample_idx + 1 AS room
    FROM stretches)
SELECT window_size, overlap, settings.label, is_valid,
       IF(is_valid, count(sample_idx), NULL) AS n_windows,
       IF(is_valid, count(DISTINCT (subject_id, record_id)) FILTER (room > 0), NULL) AS n_recordings
FROM settings
LEFT JOIN starts ON starts.label = settings.label AND room >= window_size
    AND sample_idx % greatest(window_size - overlap, 1) = 0
GROUP BY window_size, overlap, settings.label, is_valid"""

BALANCE_PLAN = f"""{COUNTS_CTE}
SELECT subject_id, label, n AS n_windows, largest // nullif(n, 0) AS factor,
       coalesce(n * factor, 0) AS n_balanced
FROM histogram
WHERE largest > 0"""

MAJORITY_CHECK = f"""{COUNTS_CTE}
SELECT subject_id,
       max(n) FILTER (label = 0) AS n_rest,
       max(n) AS n_largest,
       min(label) FILTER (n = largest AND n > 0) AS largest_label,
       n_rest = n_largest AS passed
FROM histogram
GROUP BY subject_id"""

OVERSAMPLED_WINDOWS = f"""{COUNTS_CTE},
raw_windows AS (SELECT subject_id, label, record_id, window_idx, {build_channel_arrays_sql("raw")} FROM cells GROUP BY ALL)
SELECT copies.*,
       row_number() OVER (ORDER BY subject_id, copy_idx > 0, label, copy_idx, record_id, window_idx) - 1
           AS row_no,
       acc_x, acc_y, acc_z, ppg
FROM copies JOIN raw_windows USING (subject_id, label, record_id, window_idx)"""

SUBJECT_OFFSETS = f"""{COUNTS_CTE}
SELECT subject_id, sum(n)::BIGINT AS n_windows, sum(n * factor)::BIGINT AS n_examples,
       (sum(n_examples) OVER (ORDER BY subject_id) - n_examples)::BIGINT AS first_row
FROM classes
GROUP BY subject_id"""

BALANCED_DATASET = f"""{COUNTS_CTE},
prepared AS (SELECT subject_id, label, record_id, window_idx, {build_channel_arrays_sql("score")} FROM scaled GROUP BY ALL)
SELECT copies.*, acc_x, acc_y, acc_z, ppg
FROM copies JOIN prepared USING (subject_id, label, record_id, window_idx)"""
