-- Rows and NULL first-column keys of the eight source tables.
WITH t AS (SELECT 1)
SELECT 'icustays' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE subject_id IS NULL) AS BIGINT) AS n_null_key FROM icustays
UNION ALL SELECT 'chartevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM chartevents
UNION ALL SELECT 'labevents', count(*), count(*) FILTER (WHERE labevent_id IS NULL) FROM labevents
UNION ALL SELECT 'patients', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM patients
UNION ALL SELECT 'admissions', count(*), count(*) FILTER (WHERE hadm_id IS NULL) FROM admissions
UNION ALL SELECT 'inputevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM inputevents
UNION ALL SELECT 'procedureevents', count(*), count(*) FILTER (WHERE subject_id IS NULL) FROM procedureevents
UNION ALL SELECT 'd_items', count(*), count(*) FILTER (WHERE itemid IS NULL) FROM d_items
