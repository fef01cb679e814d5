-- Gender, age, admission type and care unit per cohort stay (inner joins).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
)
SELECT c.stay_id, c.subject_id, c.first_careunit, p.gender, p.anchor_age AS age, a.admission_type
FROM cohort c JOIN patients p ON p.subject_id = c.subject_id JOIN admissions a ON a.hadm_id = c.hadm_id
