"""DuckDB reference queries for the output of the ``streams`` jobs after all input has been processed."""

from sensorframe.queries.feeds_sql import POSITIONS_CTE
from sensorframe.queries.runs_sql import OUTCOMES_CTE
from sensorframe.queries.windows_sql import build_channel_arrays_sql, build_windows_cte

_MATCHED_POSITIONS = "positions WHERE in_acc AND in_ppg AND label IS NOT NULL"

MATCHED_SAMPLES = f"""
WITH {POSITIONS_CTE}
SELECT subject_id, label, record_id, sample_idx, acc_x, acc_y, acc_z, ppg, received_at AS fused_at
FROM {_MATCHED_POSITIONS}"""

COMPLETED_WINDOWS = f"""{build_windows_cte(_MATCHED_POSITIONS)}
SELECT subject_id, label, record_id, window_idx, {build_channel_arrays_sql("score")} FROM scaled GROUP BY ALL"""

RECORDING_PROGRESS = f"""
WITH {POSITIONS_CTE}
SELECT subject_id, activity, record_id,
       count(*) FILTER (in_acc) AS n_acc,
       count(*) FILTER (in_ppg) AS n_ppg,
       max(sample_idx) + 1 AS n_expected,
       max(received_at) AS last_received_at,
       n_acc = n_expected AND n_ppg = n_expected AND n_expected >= 1200 AS ready
FROM positions
GROUP BY subject_id, activity, record_id"""

SIGNAL_HEALTH = """
SELECT subject_id, date_trunc('hour', coalesce(sampled_at, received_at)) AS hour_start,
       count(*) AS n_samples,
       count(*) FILTER (isfinite(ppg) IS NOT TRUE) AS n_missing,
       count(*) FILTER (ppg = 0) AS n_zero,
       count(*) FILTER (received_at - sampled_at > INTERVAL 60 SECONDS) AS n_late
FROM (SELECT DISTINCT * FROM ppg_samples)
GROUP BY ALL"""

DAILY_ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT model_name, scored_at::DATE AS scored_on, count(is_right) AS n_scored, count(*) - n_scored AS n_skipped,
       count(*) FILTER (is_right) / nullif(n_scored, 0) AS accuracy, accuracy < 0.3 AS below_threshold
FROM outcomes JOIN training_runs USING (run_id)
GROUP BY model_name, scored_on"""
