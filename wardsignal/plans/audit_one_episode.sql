-- Rows, subjects and repeated subjects of the cohort and of the raw stays.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
),
m AS (
    SELECT 'one_episode' AS chk, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects,
           (SELECT count(*) FROM (SELECT subject_id FROM cohort GROUP BY subject_id HAVING count(*) >= 2)) AS n_rep
    FROM cohort
    UNION ALL
    SELECT 'one_episode_raw', count(*), count(DISTINCT subject_id),
           (SELECT count(*) FROM (SELECT subject_id FROM icustays GROUP BY subject_id HAVING count(*) >= 2))
    FROM icustays
)
SELECT chk AS "check", CASE WHEN n_rep = 0 THEN 'PASS' ELSE 'FAIL' END AS status, metric, value
FROM m, LATERAL (VALUES ('n_rows', CAST(n_rows AS DOUBLE)), ('n_subjects', CAST(n_subjects AS DOUBLE)),
                        ('n_repeated_subjects', CAST(n_rep AS DOUBLE))) v(metric, value)
