"""DuckDB reference queries for ``windows``, computed at the sample level."""

from sensorframe.queries.feeds_sql import POSITIONS_CTE, REPAIRS_CTE
from sensorframe.schemas import ACC_CHANNELS, CHANNELS


def build_windows_cte(
    samples_sql: str, *, fills: bool = True, normalized: str = "clean"
) -> str:
    """Build a WITH clause that segments ``samples_sql`` into windows and exposes every preprocessing stage.

    The ``scaled`` CTE has one column per stage: ``raw`` (input), ``level`` (after imputation), ``clean`` (after
    all repairs) and ``score`` (the result of normalizing the column named by ``normalized``).
    """
    return f"""
WITH RECURSIVE {POSITIONS_CTE},
window_samples AS (
    SELECT *, sample_idx - 600 * window_idx AS step
    FROM (SELECT *, sample_idx // 600 - unnest([0, 1]) AS window_idx FROM {samples_sql})
    QUALIFY count(*) OVER (PARTITION BY subject_id, activity, record_id, window_idx) = 1200),
cells AS (
    SELECT *, {fills} AS fills, true AS wraps,
           dense_rank() OVER (ORDER BY subject_id, activity, record_id, window_idx, channel) AS lane
    FROM window_samples UNPIVOT INCLUDE NULLS (raw FOR channel IN (acc_x, acc_y, acc_z, ppg))),
{REPAIRS_CTE},
moments AS (
    SELECT lane, count({normalized}) AS n_present, avg({normalized}) AS mean,
           IF(min({normalized}) = max({normalized}), 0, stddev_pop({normalized})) AS sd
    FROM repaired GROUP BY lane),
scaled AS (
    SELECT *,
           CASE WHEN channel <> 'ppg' THEN IF(n_present = 1200, {normalized} - mean, NULL)
                WHEN sd = 0 THEN {normalized} * 0
                ELSE ({normalized} - mean) / sd END AS score
    FROM repaired JOIN moments USING (lane))"""


def build_channel_arrays_sql(
    stage_col: str, channels: tuple[str, ...] = CHANNELS
) -> str:
    """Build the aggregate expressions that collect one stage column of ``scaled`` into an array per channel."""
    return ", ".join(
        f"list({stage_col} ORDER BY step) FILTER (channel = '{name}') AS {name}"
        for name in channels
    )


_FUSED_KEY = "subject_id, label, record_id, window_idx"
_RAW_KEY = "subject_id, activity, record_id, window_idx"

RAW_WINDOWS = f"""{build_windows_cte("fused")}
SELECT {_FUSED_KEY}, {build_channel_arrays_sql("raw")} FROM cells GROUP BY ALL"""

FILLED_WINDOWS = f"""{build_windows_cte("fused")}
SELECT {_FUSED_KEY}, {build_channel_arrays_sql("level")} FROM filled GROUP BY ALL"""

PULSE_WITHOUT_ZEROS = f"""{build_windows_cte("positions WHERE in_ppg", fills=False)}
SELECT {_RAW_KEY}, list(clean ORDER BY step) AS ppg, count(*) FILTER (raw = 0 AND step < 1199)::INT AS n_zeros
FROM repaired WHERE channel = 'ppg' GROUP BY ALL"""

ACC_WITHOUT_SPIKES = f"""{build_windows_cte("positions WHERE in_acc", fills=False)}
SELECT {_RAW_KEY}, {build_channel_arrays_sql("clean", ACC_CHANNELS)}, count(*) FILTER (is_fault)::INT AS n_spikes
FROM repaired WHERE channel <> 'ppg' GROUP BY ALL"""

CLEAN_WINDOWS = f"""{build_windows_cte("fused")}
SELECT {_FUSED_KEY}, {build_channel_arrays_sql("clean")} FROM repaired GROUP BY ALL"""

CENTERED_ACC = f"""{build_windows_cte("positions WHERE in_acc", normalized="raw")}
SELECT {_RAW_KEY}, {build_channel_arrays_sql("score", ACC_CHANNELS)} FROM scaled GROUP BY ALL"""

STANDARDIZED_PULSE = f"""{build_windows_cte("positions WHERE in_ppg", normalized="raw")}
SELECT {_RAW_KEY}, list(score ORDER BY step) AS ppg, max(mean) AS ppg_mean, max(sd) AS ppg_sd
FROM scaled WHERE channel = 'ppg' GROUP BY ALL"""

PREPARED_WINDOWS = f"""{build_windows_cte("fused")}
SELECT {_FUSED_KEY}, {build_channel_arrays_sql("score")}, count(score) = count(*) AS usable FROM scaled GROUP BY ALL"""

REPAIR_COUNTS = f"""{build_windows_cte("fused")}
SELECT subject_id, channel,
       count(DISTINCT lane) AS n_windows,
       count(*) FILTER (raw IS NULL) AS n_missing,
       count(*) FILTER (raw IS NULL AND level IS NOT NULL) AS n_filled,
       count(*) FILTER (is_fault AND channel = 'ppg') AS n_zeros,
       count(*) FILTER (is_fault AND channel <> 'ppg') AS n_spikes,
       count(*) FILTER (clean IS NULL) AS n_left_missing,
       count(DISTINCT lane) FILTER (clean IS NULL) AS n_spoiled_windows
FROM repaired
GROUP BY ALL"""
