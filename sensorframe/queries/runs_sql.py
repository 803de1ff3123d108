"""DuckDB reference SQL for the ``runs`` queries."""

from sensorframe.queries.datasets_sql import LATEST_VERSION_CTE

# ``outcomes`` deduplicates the logged predictions; ``is_right`` is null for examples that cannot be scored.
OUTCOMES_CTE = """
outcomes AS (
    SELECT *,
           IF(len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3, logits, NULL) AS scores,
           list_max(scores) AS top,
           exp(scores[1] - top) + exp(scores[2] - top) + exp(scores[3] - top) AS exp_sum,
           list_position(scores, top) - 1 AS prediction,
           IF(label IN (0, 1, 2), prediction = label, NULL) AS is_right
    FROM (SELECT DISTINCT * FROM run_predictions)),
accuracies AS (SELECT run_id, avg(is_right::INT) AS accuracy FROM outcomes GROUP BY run_id)"""

_LATEST_VERSION_AT_START = "(SELECT max(c.data_version) FROM dataset_commits c WHERE c.committed_at <= started_at)"

RUN_DATA_VERSIONS = f"""
WITH asking AS (
    SELECT *,
           coalesce(data_version, 'latest') = 'latest' AS wants_latest,
           regexp_full_match(data_version, ' *[0-9]{{1,18}} *') AS is_number,
           {_LATEST_VERSION_AT_START} AS newest_seen
    FROM training_runs)
SELECT run_id,
       CASE WHEN NOT wants_latest AND NOT is_number THEN 'malformed'
            WHEN seen.data_version IS NULL THEN 'not_found'
            ELSE 'ok' END AS status,
       seen.data_version AS resolved_version,
       trim(coalesce(asking.window_size, '1200'), ' ') = seen.window_size::VARCHAR AS window_matches,
       trim(coalesce(asking.overlap, '600'), ' ') = seen.overlap::VARCHAR AS overlap_matches,
       trim(coalesce(asking.classes, 'rest-step-squat'), ' ') = array_to_string(seen.classes, '-')
           AS classes_match
FROM asking
LEFT JOIN dataset_commits seen ON seen.committed_at <= started_at AND seen.data_version =
    CASE WHEN wants_latest THEN newest_seen WHEN is_number THEN try_cast(asking.data_version AS BIGINT) END"""

RUN_SPLIT_SIZES = f"""
WITH {LATEST_VERSION_CTE},
typed AS (
    SELECT run_id,
           [coalesce(train_subjects, '0-1-2-3'), coalesce(validation_subjects, '4'),
            coalesce(test_subjects, '5-6')] AS texts
    FROM training_runs),
lists AS (
    SELECT run_id,
           regexp_full_match(array_to_string(texts, '-') || '-', '( *[0-9]{{1,18}} *-)+') AS well_formed,
           [[try_cast(id AS BIGINT) FOR id IN string_split(text, '-')] FOR text IN texts] AS ids
    FROM typed),
sizes AS (
    SELECT run_id, well_formed, flatten(ids) AS all_ids,
           count(DISTINCT subject_id) FILTER (subject_id IN all_ids) AS n_known,
           count(*) FILTER (subject_id NOT IN ids[2] AND subject_id NOT IN ids[3]) AS n_train,
           count(*) FILTER (subject_id IN ids[2]) AS n_validation,
           count(*) FILTER (subject_id IN ids[3]) AS n_test,
           count(DISTINCT subject_id) - n_known AS n_new_subjects
    FROM lists LEFT JOIN latest ON true
    GROUP BY run_id, well_formed, ids)
SELECT run_id,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN list_unique(all_ids) < len(all_ids) THEN 'repeated'
            WHEN n_known < len(all_ids) THEN 'unknown_subject'
            ELSE 'ok' END AS status,
       IF(status = 'ok', n_train, NULL) AS n_train,
       IF(status = 'ok', n_validation, NULL) AS n_validation,
       IF(status = 'ok', n_test, NULL) AS n_test,
       IF(status = 'ok', n_new_subjects, NULL) AS n_new_subjects
FROM sizes"""

RUN_PARAMS = f"""
WITH settings AS (
    SELECT run_id, environment AS experiment, environment,
           coalesce(epochs, '1') AS epochs,
           coalesce(learning_rate, '0.01') AS learning_rate,
           coalesce(dropout_rate, '0.01') AS dropout_rate,
           coalesce(train_subjects, '0-1-2-3') AS train_subjects,
           coalesce(validation_subjects, '4') AS validation_subjects,
           coalesce(test_subjects, '5-6') AS test_subjects,
           coalesce(num_cell_dense1, '32') AS num_cell_dense1,
           coalesce(num_cell_lstm1, '32') AS num_cell_lstm1,
           coalesce(num_cell_lstm2, '32') AS num_cell_lstm2,
           coalesce(num_cell_lstm3, '32') AS num_cell_lstm3,
           coalesce(window_size, '1200') AS window_size,
           coalesce(overlap, '600') AS overlap,
           coalesce(accuracy_threshold, '0.3') AS accuracy_threshold,
           coalesce(classes, 'rest-step-squat') AS classes,
           coalesce(nullif(data_version, 'latest'), {_LATEST_VERSION_AT_START}::VARCHAR) AS data_version
    FROM training_runs)
SELECT run_id, param_name, experiment, param_value
FROM settings UNPIVOT INCLUDE NULLS (param_value FOR param_name IN (COLUMNS(* EXCLUDE (run_id, experiment))))"""

SETTING_PROBLEMS = rf"""
WITH params AS ({RUN_PARAMS}),
numbers AS (
    SELECT *,
           IF(regexp_full_match(param_value, IF(param_name SIMILAR TO '.*(rate|threshold)',
                  ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *', ' *-?\d{{1,9}} *')),
              try_cast(param_value AS DOUBLE), NULL) AS number
    FROM params
    WHERE param_name SIMILAR TO 'epochs|num_cell.*|window_size|overlap|.*(rate|threshold)')
SELECT run_id, param_name, param_value, IF(isfinite(number), 'out_of_range', 'malformed') AS problem
FROM numbers JOIN (SELECT run_id, number AS size FROM numbers WHERE param_name = 'window_size') USING (run_id)
WHERE isfinite(number) IS NOT TRUE OR CASE param_name
    WHEN 'overlap' THEN number >= size
    WHEN 'dropout_rate' THEN number < 0 OR number >= 1
    WHEN 'accuracy_threshold' THEN false
    ELSE number <= 0 END
UNION ALL
SELECT run_id, 'environment', environment, 'out_of_range'
FROM training_runs WHERE environment NOT IN ('Development', 'Staging', 'Production')"""

PREDICTED_CLASSES = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, example_no, prediction, ['rest', 'squat', 'step'][prediction + 1] AS activity,
       1 / exp_sum AS confidence, is_right
FROM outcomes"""

RUN_METRICS = f"""
WITH {OUTCOMES_CTE},
classes AS (
    SELECT run_id,
           count(*) - count(is_right) AS n_skipped,
           count(is_right) FILTER (label = class) AS support,
           count(is_right) FILTER (prediction = class) AS predicted,
           count(*) FILTER (is_right AND label = class) AS hits
    FROM (SELECT *, unnest([0, 1, 2]) AS class FROM outcomes)
    GROUP BY run_id, class)
SELECT run_id, sum(support)::BIGINT AS n_scored, max(n_skipped) AS n_skipped,
       sum(hits) / nullif(n_scored, 0) AS accuracy,
       sum(support * hits / greatest(predicted, 1)) / nullif(n_scored, 0) AS weighted_precision,
       sum(support * hits / greatest(support, 1)) / nullif(n_scored, 0) AS weighted_recall,
       sum(support * 2 * hits / greatest(support + predicted, 1)) / nullif(n_scored, 0) AS weighted_f1
FROM classes
GROUP BY run_id"""

RUN_LOSS = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, count(is_right) AS n_scored, count(*) - n_scored AS n_skipped,
       avg(top - scores[label::BIGINT + 1] + ln(exp_sum)) FILTER (is_right IS NOT NULL) AS loss
FROM outcomes
GROUP BY run_id"""

CONFUSION_MATRIX = f"""
WITH {OUTCOMES_CTE},
cells AS (
    SELECT run_id, (cell // 3)::INT AS label, (cell % 3)::INT AS prediction
    FROM (SELECT run_id, unnest(range(9)) AS cell FROM accuracies WHERE accuracy IS NOT NULL))
SELECT run_id, label, prediction, count(is_right) AS n_examples,
       n_examples / nullif(sum(n_examples) OVER (PARTITION BY run_id, label), 0) AS share_of_label,
       n_examples / nullif(sum(n_examples) OVER (PARTITION BY run_id, prediction), 0) AS share_of_prediction
FROM cells LEFT JOIN outcomes USING (run_id, label, prediction)
GROUP BY run_id, label, prediction"""

SUBJECT_ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT model_name, subject_id, count(DISTINCT run_id) AS n_runs, count(*) AS n_scored,
       count(*) FILTER (is_right) / n_scored AS accuracy,
       sum(count(*) FILTER (is_right)) OVER model / sum(n_scored) OVER model AS model_accuracy,
       rank() OVER (PARTITION BY model_name ORDER BY accuracy) AS worst_rank
FROM outcomes JOIN training_runs USING (run_id)
WHERE is_right IS NOT NULL
GROUP BY model_name, subject_id
WINDOW model AS (PARTITION BY model_name)"""

QUALITY_GATE = rf"""
WITH {OUTCOMES_CTE},
verdicts AS (
    SELECT run_id,
           count(DISTINCT check_name) >= 5 AND count(*) FILTER (outcome = 'Passed') = count(*) AS all_passed
    FROM run_checks GROUP BY run_id),
thresholds AS (
    SELECT run_id, coalesce(accuracy_threshold, '0.3') AS text,
           IF(regexp_full_match(text, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'),
              try_cast(text AS DOUBLE), NULL) AS number
    FROM training_runs)
SELECT run_id, accuracy, IF(isfinite(number), number, NULL) AS threshold, all_passed IS TRUE AS checks_passed,
       (checks_passed AND accuracy >= threshold) IS TRUE AS passed
FROM thresholds LEFT JOIN accuracies USING (run_id) LEFT JOIN verdicts USING (run_id)"""

RELEASED_REGISTRY = f"""
WITH gate AS ({QUALITY_GATE}),
released AS (
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) + coalesce(
               (SELECT max(model_version) FROM model_versions v WHERE v.model_name = runs.model_name), 0
           ) AS model_version,
           IF(environment IN ('Staging', 'Production'), environment, 'None') AS stage,
           run_id, true AS is_new
    FROM training_runs runs JOIN gate USING (run_id) ANTI JOIN model_versions USING (run_id)
    WHERE passed),
entries AS (FROM released UNION ALL SELECT model_name, model_version, stage, run_id, false FROM model_versions)
SELECT * REPLACE (
    IF(EXISTS (
        FROM released later
        WHERE later.model_name = entries.model_name AND later.model_version > entries.model_version
          AND later.stage = entries.stage AND later.stage <> 'None'
    ), 'Archived', stage) AS stage)
FROM entries"""

PROMOTED_STAGES = """
SELECT model_name, model_version, run_id, stage AS old_stage,
       CASE WHEN model_version = max(model_version) OVER (PARTITION BY model_name) THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived'
            ELSE stage END AS new_stage
FROM model_versions"""

LATEST_VERSUS_PRODUCTION = f"""
WITH {OUTCOMES_CTE},
measured AS (FROM model_versions LEFT JOIN accuracies USING (run_id)),
newest AS (SELECT DISTINCT ON (model_name) * FROM measured ORDER BY model_version DESC),
live AS (SELECT DISTINCT ON (model_name) * FROM measured WHERE stage = 'Production' ORDER BY model_version DESC)
SELECT model_name, newest.model_version AS latest_version, newest.stage AS latest_stage,
       live.model_version AS production_version,
       newest.accuracy AS latest_accuracy, live.accuracy AS production_accuracy,
       newest.accuracy < live.accuracy AS latest_is_worse
FROM newest LEFT JOIN live USING (model_name)"""

REGISTRY_PROBLEMS = f"""
WITH gate AS ({QUALITY_GATE}),
problems AS (
    SELECT *, 'unknown_run' AS problem FROM model_versions ANTI JOIN gate USING (run_id)
    UNION ALL
    SELECT *, 'failed_gate' FROM model_versions WHERE run_id IN (SELECT run_id FROM gate WHERE NOT passed)
    UNION ALL
    SELECT *, 'repeated_run' FROM model_versions WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY created_at, model_name, model_version) > 1
    UNION ALL
    SELECT *, 'not_archived' FROM model_versions WHERE stage IN ('Staging', 'Production')
    QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY model_version DESC) > 1)
SELECT * EXCLUDE (created_at) FROM problems"""

SUBJECT_LINEAGE = f"""
WITH resolved AS ({RUN_DATA_VERSIONS}),
sizes AS ({RUN_SPLIT_SIZES}),
models AS (
    SELECT stage, resolved_version AS data_version,
           [[try_cast(id AS BIGINT) FOR id IN string_split(text, '-')]
            FOR text IN [coalesce(train_subjects, '0-1-2-3'), coalesce(validation_subjects, '4'),
                         coalesce(test_subjects, '5-6')]] AS ids
    FROM model_versions JOIN training_runs USING (run_id) JOIN resolved USING (run_id) JOIN sizes USING (run_id)
    WHERE resolved.status = 'ok' AND sizes.status <> 'malformed'),
uses AS (
    SELECT subject_id, data_version, stage,
           subject_id IN ids[1] OR subject_id NOT IN flatten(ids) AS trained, subject_id IN ids[3] AS tested
    FROM (SELECT DISTINCT subject_id, data_version FROM dataset_examples JOIN dataset_commits USING (data_version))
    LEFT JOIN models USING (data_version))
SELECT subject_id,
       count(*) FILTER (trained) AS n_trained,
       count(*) FILTER (tested) AS n_tested,
       count(*) FILTER (trained AND tested) AS n_leaked,
       count(*) FILTER (trained AND stage = 'Production') AS n_in_production,
       max(data_version) < (SELECT max(data_version) FROM dataset_commits) AS has_left
FROM uses
GROUP BY subject_id"""
