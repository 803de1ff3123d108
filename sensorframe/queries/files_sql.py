"""DuckDB reference SQL for the ``files`` queries, excluding file decoding, which cannot be expressed in SQL."""

PARSED_FILES_CTE = r"""
parsed AS (
    SELECT file_path, size_bytes, modified_at,
           unnest(regexp_extract(
               file_path,
               '\AS([1-9][0-9]{0,17})/(rest|squat|step)([1-9][0-9]{0,17})_(acc|ppg)\.mat\z',
               ['folder_no', 'class_name', 'record_no', 'suffix']))
    FROM recording_files),
identified AS (
    SELECT file_path, size_bytes, modified_at,
           try_cast(folder_no AS BIGINT) - 1 AS subject_id,
           nullif(class_name, '') AS activity,
           list_position(['rest', 'squat', 'step'], class_name) - 1 AS label,
           try_cast(record_no AS BIGINT) AS record_id,
           nullif(suffix, '') AS sensor
    FROM parsed)"""

INPUT_LISTING = f"WITH {PARSED_FILES_CTE} SELECT * FROM identified"

SUBJECT_FOLDERS = """
SELECT folder[2:]::BIGINT - 1 AS subject_id,
       count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_upload,
       subject_id - lag(subject_id, 1, -1) OVER (ORDER BY subject_id) - 1 AS n_skipped_before
FROM recording_files
WHERE regexp_full_match(folder, 'S[1-9][0-9]{0,17}')
GROUP BY folder"""

RECORDING_PAIRS = f"""
WITH {PARSED_FILES_CTE}
SELECT subject_id, activity, record_id, acc.file_path AS acc_path, ppg.file_path AS ppg_path,
       acc_path IS NOT NULL AND ppg_path IS NOT NULL AS paired,
       IF(paired, greatest(acc.modified_at, ppg.modified_at), NULL) AS complete_at
FROM (FROM identified WHERE sensor = 'acc') acc
FULL JOIN (FROM identified WHERE sensor = 'ppg') ppg USING (subject_id, activity, record_id)"""

RECORDING_COUNTS = f"""
WITH pairs AS ({RECORDING_PAIRS}),
grid AS (SELECT DISTINCT subject_id, unnest(['rest', 'squat', 'step']) AS activity FROM pairs)
SELECT subject_id, activity,
       count(*) FILTER (paired) AS n_recordings,
       count(*) FILTER (NOT paired) AS n_unpaired,
       coalesce(list(record_id ORDER BY record_id) FILTER (paired), []) = range(1, n_recordings + 1)
           AS numbered_from_one
FROM grid LEFT JOIN pairs USING (subject_id, activity)
GROUP BY subject_id, activity"""
