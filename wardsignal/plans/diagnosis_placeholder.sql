-- The leakage-safe placeholder n_diagnoses = 0 per cohort stay.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
)
SELECT stay_id, 0 AS n_diagnoses FROM cohort
