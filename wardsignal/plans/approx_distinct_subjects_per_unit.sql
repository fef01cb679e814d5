-- Exact stays and distinct subjects per first care unit (the sketch's target).
WITH t AS (SELECT 1)
SELECT first_careunit, CAST(count(*) AS BIGINT) AS n_stays, CAST(count(DISTINCT subject_id) AS BIGINT) AS subjects
FROM icustays GROUP BY first_careunit
