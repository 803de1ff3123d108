"""DuckDB reference SQL for the ``feeds`` queries, computed at the sample level."""

# ``positions`` has one row per sample position in either feed. ``fused`` keeps only recordings with a known
# activity whose positions match in both feeds.
POSITIONS_CTE = """
acc AS (SELECT DISTINCT * FROM acc_samples),
pulse AS (SELECT DISTINCT * FROM ppg_samples),
positions AS (
    SELECT subject_id, activity, record_id, sample_idx,
           list_position(['rest', 'squat', 'step'], activity) - 1 AS label,
           acc.received_at IS NOT NULL AS in_acc,
           pulse.received_at IS NOT NULL AS in_ppg,
           greatest(acc.received_at, pulse.received_at) AS received_at,
           abs(epoch_us(acc.sampled_at) - epoch_us(pulse.sampled_at)) AS clock_gap_us,
           IF(isfinite(acc_x), acc_x, NULL) AS acc_x,
           IF(isfinite(acc_y), acc_y, NULL) AS acc_y,
           IF(isfinite(acc_z), acc_z, NULL) AS acc_z,
           IF(isfinite(ppg), ppg, NULL) AS ppg
    FROM acc FULL JOIN pulse USING (subject_id, activity, record_id, sample_idx)),
fused AS (
    FROM positions
    WHERE label IS NOT NULL
    QUALIFY bool_and(in_acc AND in_ppg) OVER (PARTITION BY subject_id, activity, record_id))"""

# ``lane`` identifies one channel of a window or of a contiguous recording segment. The input CTE ``cells`` holds
# its values indexed by ``step``, with two flags: ``fills`` (interpolate missing values) and ``wraps`` (use the
# last value as the first value's left neighbour).
REPAIRS_CTE = """
filled AS (
    SELECT *,
           coalesce(raw, IF(fills, (
               IF(wraps AND step = 0, last_value(raw) OVER whole, lag(raw) OVER whole) + lead(raw) OVER whole
           ) / 2, NULL)) AS level
    FROM cells
    WINDOW whole AS (
        PARTITION BY lane ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
suspects AS MATERIALIZED (
    SELECT lane, step, channel, level,
           IF(step = min(step) OVER whole, last_value(level) OVER whole, lag(level) OVER whole) AS left_level,
           lead(level) OVER whole AS right_level
    FROM filled
    WINDOW whole AS (
        PARTITION BY lane ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY step < max(step) OVER whole
        AND (step > min(step) OVER whole OR (wraps AND channel = 'ppg'))
        AND IF(channel = 'ppg', level = 0, abs(level - right_level) > 5000)),
swept AS (
    SELECT lane, step,
           (channel = 'ppg' OR abs(level - left_level) > 5000) IS TRUE AS is_fault,
           IF(is_fault, (left_level + right_level) / 2, level) AS outcome
    FROM suspects ANTI JOIN (SELECT lane, step + 1 AS step FROM suspects) USING (lane, step)
    UNION ALL
    SELECT next.lane, next.step,
           (channel = 'ppg' OR abs(level - swept.outcome) > 5000) IS TRUE AS is_next_fault,
           IF(is_next_fault, (swept.outcome + right_level) / 2, level)
    FROM swept JOIN suspects AS next ON next.lane = swept.lane AND next.step = swept.step + 1),
repaired AS (
    SELECT filled.*, is_fault IS TRUE AS is_fault, IF(is_fault, outcome, level) AS clean
    FROM filled LEFT JOIN swept USING (lane, step))"""

FUSED_SAMPLES = f"""
WITH {POSITIONS_CTE}
SELECT subject_id, label, record_id, sample_idx, acc_x, acc_y, acc_z, ppg FROM fused"""

SENSOR_ALIGNMENT = f"""
WITH {POSITIONS_CTE}
SELECT subject_id, activity, record_id,
       count(*) FILTER (in_acc) AS n_acc,
       count(*) FILTER (in_ppg) AS n_ppg,
       count(*) FILTER (in_acc AND in_ppg) AS n_shared,
       CASE WHEN n_ppg = 0 THEN 'acc_only'
            WHEN n_acc = 0 THEN 'ppg_only'
            WHEN n_acc <> n_ppg THEN 'unequal_length'
            WHEN n_shared < n_acc THEN 'other_positions'
            ELSE 'matched' END AS status,
       max(clock_gap_us) AS max_clock_gap_us
FROM positions
GROUP BY subject_id, activity, record_id"""

LOST_RANGES = f"""
WITH {POSITIONS_CTE},
marks AS (
    SELECT subject_id, activity, record_id, 'acc' AS sensor, sample_idx FROM acc
    UNION ALL
    SELECT subject_id, activity, record_id, 'ppg', sample_idx FROM pulse
    UNION ALL
    SELECT subject_id, activity, record_id, unnest(['acc', 'ppg']), max(sample_idx) + 1
    FROM positions GROUP BY subject_id, activity, record_id)
SELECT subject_id, activity, record_id, sensor,
       lag(sample_idx, 1, -1) OVER (PARTITION BY subject_id, activity, record_id, sensor ORDER BY sample_idx)
           + 1 AS first_idx,
       sample_idx - 1 AS last_idx,
       last_idx - first_idx + 1 AS n_lost
FROM marks
QUALIFY n_lost > 0"""

CORPUS_SIZE = f"""
WITH {POSITIONS_CTE},
recordings AS (SELECT subject_id, label, record_id, count(*) AS n FROM fused GROUP BY ALL)
SELECT ['subject_label', 'subject', 'label', 'total'][grouping(subject_id, label) + 1] AS grain,
       subject_id, label,
       count(*) AS n_recordings,
       coalesce(sum(n), 0)::BIGINT AS n_samples,
       coalesce(max(n), 0) AS longest
FROM recordings
GROUP BY CUBE (subject_id, label)"""

CLEAN_RECORDINGS = f"""
WITH RECURSIVE {POSITIONS_CTE},
stretches AS (
    SELECT *,
           sample_idx - row_number() OVER (PARTITION BY subject_id, label, record_id ORDER BY sample_idx)
               AS stretch
    FROM fused),
cells AS (
    SELECT *, sample_idx AS step, true AS fills, false AS wraps,
           dense_rank() OVER (ORDER BY subject_id, label, record_id, stretch, channel) AS lane
    FROM stretches UNPIVOT INCLUDE NULLS (raw FOR channel IN (acc_x, acc_y, acc_z, ppg))),
{REPAIRS_CTE}
SELECT subject_id, label, record_id, sample_idx,
       max(clean) FILTER (channel = 'acc_x') AS acc_x,
       max(clean) FILTER (channel = 'acc_y') AS acc_y,
       max(clean) FILTER (channel = 'acc_z') AS acc_z,
       max(clean) FILTER (channel = 'ppg') AS ppg
FROM repaired
GROUP BY ALL"""

DROPOUT_STRETCHES = f"""
WITH {POSITIONS_CTE},
faults AS (
    SELECT *, IF(raw IS NULL, 'missing', 'zero') AS kind,
           sample_idx - row_number() OVER (
               PARTITION BY subject_id, activity, record_id, channel, kind ORDER BY sample_idx) AS stretch
    FROM positions UNPIVOT INCLUDE NULLS (raw FOR channel IN (acc_x, acc_y, acc_z, ppg))
    WHERE IF(channel = 'ppg', in_ppg AND coalesce(raw, 0) = 0, in_acc AND raw IS NULL))
SELECT subject_id, activity, record_id, channel,
       min(sample_idx) AS first_idx, max(sample_idx) AS last_idx, kind, count(*) AS n_samples
FROM faults
GROUP BY subject_id, activity, record_id, channel, kind, stretch
HAVING n_samples > 1"""
