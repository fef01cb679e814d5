-- First ICU stay per subject (earliest intime, then lowest stay_id), kept when it
-- has an outtime and lasted at least 12 whole hours.
WITH ranked AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn
    FROM icustays
)
SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
       CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
FROM ranked
WHERE rn = 1 AND outtime IS NOT NULL
  AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
