"""DuckDB reference SQL for the ``models`` queries that do not require evaluating a recurrent layer."""

from sensorframe.queries.datasets_sql import HAS_SHAPE, LATEST_VERSION_CTE, N_NOT_FINITE

NORMALIZATION_STATISTICS = f"""
WITH {LATEST_VERSION_CTE},
steps AS (
    SELECT unnest(acc_x) AS x, unnest(acc_y) AS y, unnest(acc_z) AS z, unnest(ppg) AS pulse
    FROM (SELECT * REPLACE (1200 AS window_size) FROM assigned)
    WHERE split_name = 'train' AND label IN (0, 1, 2) AND {HAS_SHAPE} AND {N_NOT_FINITE} = 0),
network AS (
    SELECT first(weights) FILTER (layer = 'dense1' AND tensor = 'kernel') AS kernel,
           first(weights) FILTER (layer = 'dense1' AND tensor = 'bias') AS biases,
           first(weights) FILTER (tensor = 'moving_mean') AS means,
           first(weights) FILTER (tensor = 'moving_variance') AS variances
    FROM model_weights
    WHERE model_version = (SELECT max(model_version) FROM model_weights)),
units AS (
    SELECT unnest(range(len(biases)))::INT AS unit_idx, unnest(biases) AS bias,
           unnest(means) AS old_mean, unnest(variances) AS old_variance,
           unnest([kernel[unit : len(kernel) : len(biases)] FOR unit IN range(1, len(biases) + 1)]) AS slopes
    FROM network),
outputs AS (
    SELECT units.*, x * slopes[1] + y * slopes[2] + z * slopes[3] + pulse * slopes[4] + bias AS output
    FROM units LEFT JOIN steps ON true)
SELECT unit_idx, old_mean, old_variance, avg(output) AS new_mean, var_pop(output) AS new_variance
FROM outputs
GROUP BY ALL"""

MODEL_CHECKS = f"""
WITH {LATEST_VERSION_CTE},
networks AS (
    SELECT model_version,
           bool_or(layer = 'dense1' AND dims[1] = 4)
               AND max(input_steps) = coalesce((SELECT window_size FROM newest), 1200) AS takes_input,
           bool_or(layer = 'dense2' AND dims[2] = (SELECT count(DISTINCT label) FROM latest)) AS gives_output
    FROM model_weights WHERE tensor = 'kernel' GROUP BY model_version),
violations AS (
    SELECT model_version,
           (SELECT count(*) FROM latest WHERE NOT ({HAS_SHAPE})) AS test_shape_input,
           (SELECT count(*) FROM latest WHERE label IS NULL) AS test_shape_output,
           (NOT takes_input)::BIGINT AS test_model_input,
           (NOT gives_output)::BIGINT AS test_model_output,
           (NOT takes_input OR NOT gives_output
            OR (SELECT count(*) < 3 FROM assigned WHERE split_name = 'test' AND {HAS_SHAPE})
           )::BIGINT AS test_prediction_shape
    FROM networks)
SELECT *, IF(n_violations = 0, 'Passed', 'Failed') AS outcome
FROM violations UNPIVOT (n_violations FOR check_name IN (COLUMNS('test_.*')))"""
