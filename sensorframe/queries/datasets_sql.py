"""DuckDB reference SQL for the ``datasets`` queries."""

from sensorframe.schemas import CHANNELS

FINITE_CHANNELS = ", ".join(
    f"[IF(isfinite(x), x, NULL) FOR x IN {name}] AS {name}" for name in CHANNELS
)
HAS_SHAPE = " AND ".join(
    f"len({name}) IS NOT DISTINCT FROM window_size" for name in CHANNELS
)
N_NOT_FINITE = " + ".join(
    f"coalesce(len([x FOR x IN {name} IF isfinite(x) IS NOT TRUE]), 0)"
    for name in CHANNELS
)

# ``latest`` contains the latest version's examples; ``assigned`` adds their split assignments.
LATEST_VERSION_CTE = """
newest AS (FROM dataset_commits ORDER BY data_version DESC LIMIT 1),
latest AS (FROM dataset_examples JOIN newest USING (data_version)),
listed AS (
    SELECT DISTINCT ON (subject_id) *
    FROM subject_splits
    WHERE split_name IN ('train', 'validation', 'test')
    ORDER BY list_position(['test', 'validation', 'train'], split_name), list_pos),
assigned AS (
    SELECT latest.*, coalesce(listed.split_name, 'train') AS split_name, list_pos,
           subject_id NOT IN (SELECT subject_id FROM subject_splits) AS is_new
    FROM latest LEFT JOIN listed USING (subject_id)),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY split_name ORDER BY list_pos NULLS LAST, subject_id, example_id) - 1
               AS split_row
    FROM assigned)"""

VERSION_HISTORY = """
SELECT data_version, committed_at IS NOT NULL AS committed, committed_at, window_size, overlap,
       data_version IS NOT DISTINCT FROM (SELECT max(data_version) FROM dataset_commits) AS is_latest,
       count(example_id) AS n_examples,
       count(DISTINCT subject_id) AS n_subjects,
       count(DISTINCT label) AS n_labels
FROM (FROM dataset_commits FULL JOIN dataset_examples USING (data_version))
GROUP BY data_version, committed_at, window_size, overlap"""

EXAMPLES_AS_OF = f"""
WITH seen AS (
    FROM dataset_commits WHERE committed_at <= TIMESTAMP '2026-03-16' ORDER BY data_version DESC LIMIT 1)
SELECT example_id, data_version, subject_id, label,
       IF(label >= 0, classes[label::BIGINT + 1], NULL) AS activity, {FINITE_CHANNELS}
FROM dataset_examples JOIN seen USING (data_version)"""

VERSION_DIFFERENCE = """
WITH versions AS (SELECT data_version, rank() OVER (ORDER BY data_version DESC) AS age FROM dataset_commits),
contents AS (
    SELECT subject_id, count(*) FILTER (age = 2) AS n_old, count(*) FILTER (age = 1) AS n_new
    FROM dataset_examples JOIN versions USING (data_version)
    WHERE age <= 2
    GROUP BY subject_id, label, acc_x, acc_y, acc_z, ppg)
SELECT subject_id,
       sum(least(n_old, n_new))::BIGINT AS n_kept,
       sum(n_old)::BIGINT - n_kept AS n_removed,
       sum(n_new)::BIGINT - n_kept AS n_added,
       CASE WHEN sum(n_old) = 0 THEN 'joined'
            WHEN sum(n_new) = 0 THEN 'left'
            WHEN bool_and(n_old = n_new) THEN 'unchanged'
            ELSE 'changed' END AS status
FROM contents
GROUP BY subject_id"""

EXAMPLE_FAULT_COUNTS = f"""
WITH flagged AS (
    SELECT data_version, example_id,
           NOT ({HAS_SHAPE}) AS bad_shape,
           (label BETWEEN 0 AND len(classes) - 1) IS NOT TRUE AS bad_label,
           {N_NOT_FINITE} > 0 AS not_finite
    FROM dataset_examples JOIN dataset_commits USING (data_version))
SELECT data_version,
       count(example_id) AS n_examples,
       count(*) FILTER (bad_shape) AS n_bad_shape,
       count(*) FILTER (bad_label) AS n_bad_label,
       count(*) FILTER (not_finite) AS n_not_finite,
       count(*) FILTER (NOT (bad_shape OR bad_label OR not_finite)) AS n_sound,
       n_bad_shape + n_bad_label = 0 AS passed
FROM dataset_commits LEFT JOIN flagged USING (data_version)
GROUP BY data_version"""

PUBLISHED_VERSIONS = """
WITH versions AS (
    SELECT data_version, rank() OVER (ORDER BY data_version) - 1 AS store_version,
           data_version = max(data_version) OVER () AS is_current
    FROM dataset_commits)
SELECT store_version, subject_id, data_version, count(*) AS n_indexed, count(*) AS n_stored,
       min(example_id) AS first_example_id, max(example_id) AS last_example_id, is_current
FROM dataset_examples JOIN versions USING (data_version)
GROUP BY ALL"""

WIDE_CELLS = f"""
WITH {LATEST_VERSION_CTE},
shaped AS (
    SELECT example_id, label, window_size, {FINITE_CHANNELS} FROM (FROM latest WHERE {HAS_SHAPE}))
SELECT example_id, unnest(range(window_size))::INT AS step_idx,
       [unnest(acc_x), unnest(acc_y), unnest(acc_z), unnest(ppg)] AS step_values,
       label::DOUBLE AS target
FROM shaped"""

SUBJECT_SPLITS = f"""
WITH {LATEST_VERSION_CTE}
SELECT subject_id, split_name, is_new,
       row_number() OVER (PARTITION BY split_name ORDER BY list_pos NULLS LAST, subject_id) - 1 AS split_pos
FROM (SELECT DISTINCT subject_id, split_name, is_new, list_pos FROM assigned)"""

LIST_PROBLEMS = f"""
WITH {LATEST_VERSION_CTE},
subjects AS (
    SELECT subject_id, count(*) AS n_entries, list_sort(list(DISTINCT split_name)) AS names
    FROM subject_splits GROUP BY subject_id),
problems AS (
    SELECT subject_id, 'repeated' AS problem FROM subjects WHERE n_entries > len(names)
    UNION
    SELECT subject_id, 'overlapping' FROM subjects WHERE len(names) > 1
    UNION
    SELECT subject_id, 'unknown_list' FROM subject_splits WHERE split_name NOT IN ('train', 'validation', 'test')
    UNION
    SELECT subject_id, 'unknown_subject' FROM subjects ANTI JOIN latest USING (subject_id))
SELECT subject_id, problem, n_entries, array_to_string(names, ',') AS split_names
FROM problems JOIN subjects USING (subject_id)"""

SPLIT_ROWS = f"WITH {LATEST_VERSION_CTE} SELECT example_id, split_name, split_row, subject_id, label FROM numbered"

SPLIT_SHAPES = f"""
WITH {LATEST_VERSION_CTE}
SELECT split_name, count(*) AS n_examples, count(DISTINCT label) AS n_classes,
       max(list_count(lengths))::INT AS n_channels,
       min(list_min(lengths))::INT AS min_steps,
       max(list_max(lengths))::INT AS max_steps
FROM (SELECT *, [len(acc_x), len(acc_y), len(acc_z), len(ppg)] AS lengths FROM assigned)
GROUP BY split_name"""

HEAD_EXAMPLES = f"""
WITH {LATEST_VERSION_CTE}
SELECT split_name, split_row, example_id, label, {FINITE_CHANNELS}
FROM numbered
WHERE split_row < CASE split_name WHEN 'train' THEN 1 WHEN 'test' THEN 3 END"""

_WEIGHTED_SIGNAL = " + ".join(
    f"coalesce(list_sum([abs(x) * step FOR x, step IN {name} IF isfinite(x)]), 0)"
    for name in CHANNELS
)

MIGRATED_VERSIONS = f"""
WITH exported AS (
    SELECT *, row_number() OVER (PARTITION BY data_version ORDER BY subject_id, example_id) - 1 AS row_no
    FROM dataset_examples
    JOIN (SELECT *, row_number() OVER (ORDER BY data_version) - 1 AS store_version FROM dataset_commits)
        USING (data_version)
    WHERE {HAS_SHAPE})
SELECT store_version, subject_id, data_version, window_size, min(row_no) AS first_row, count(*) AS n_examples,
       coalesce(sum(label), 0)::BIGINT AS label_sum, sum({_WEIGHTED_SIGNAL}) AS signal_sum
FROM exported
GROUP BY ALL"""
