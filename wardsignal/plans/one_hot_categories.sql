-- One 0/1 flag per stay and observed care unit or admission type level.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
),
attrs AS (
    SELECT c.stay_id, 'first_careunit' AS attribute, c.first_careunit AS value FROM cohort c
    UNION ALL
    SELECT c.stay_id, 'admission_type', a.admission_type FROM cohort c LEFT JOIN admissions a ON a.hadm_id = c.hadm_id
), levels AS (SELECT DISTINCT attribute, value AS level FROM attrs WHERE value IS NOT NULL)
SELECT a.stay_id, l.attribute || '_' || l.level AS "column",
       CAST(a.value IS NOT DISTINCT FROM l.level AS INTEGER) AS flag
FROM attrs a JOIN levels l ON l.attribute = a.attribute
