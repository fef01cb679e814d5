-- On eligible label rows, composite against 'any event time present'.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
),
vaso_items AS (
    SELECT itemid FROM d_items
    WHERE regexp_matches(lower(label), 'norepinephrine|epinephrine|dopamine|dobutamine|vasopressin|phenylephrine')
), vent_items AS (
    SELECT itemid FROM d_items WHERE regexp_matches(lower(label), 'invasive.*vent|ventilation.*invasive')
), grid AS (
    SELECT c.*, h.horizon_hours, c.intime + INTERVAL 6 HOUR AS prediction_start,
           c.intime + to_hours(6 + h.horizon_hours) AS prediction_end
    FROM cohort c CROSS JOIN (VALUES (24), (36), (48)) h(horizon_hours)
), timed AS (
    SELECT g.*,
        (SELECT min(a.deathtime) FROM admissions a WHERE a.hadm_id = g.hadm_id
           AND a.deathtime > g.prediction_start AND a.deathtime <= g.prediction_end) AS death_time,
        (SELECT min(i.starttime) FROM inputevents i WHERE i.stay_id = g.stay_id
           AND i.itemid IN (SELECT itemid FROM vaso_items) AND i.starttime > g.prediction_start
           AND i.starttime <= g.prediction_end AND i.starttime <= g.outtime) AS vasopressor_time,
        (SELECT min(p.starttime) FROM procedureevents p WHERE p.stay_id = g.stay_id
           AND p.itemid IN (SELECT itemid FROM vent_items) AND p.starttime > g.prediction_start
           AND p.starttime <= g.prediction_end AND p.starttime <= g.outtime) AS ventilation_time
    FROM grid g
), labels AS (
    SELECT subject_id, stay_id, intime, outtime, CAST(horizon_hours AS INTEGER) AS horizon_hours,
           prediction_start, prediction_end, death_time, vasopressor_time, ventilation_time,
           CAST(death_time IS NOT NULL AS INTEGER) AS death_event,
           CAST(vasopressor_time IS NOT NULL AS INTEGER) AS vasopressor_event,
           CAST(ventilation_time IS NOT NULL AS INTEGER) AS ventilation_event,
           CAST(coalesce(death_time, vasopressor_time, ventilation_time) IS NOT NULL AS INTEGER) AS deteriorated_composite,
           CAST(coalesce(death_time, vasopressor_time, ventilation_time) IS NOT NULL
                OR outtime >= prediction_end AS INTEGER) AS eligible
    FROM timed
)
SELECT horizon_hours, CAST(count(*) AS BIGINT) AS n_eligible,
       CAST(count(*) FILTER (WHERE deteriorated_composite
            <> CAST(coalesce(death_time, vasopressor_time, ventilation_time) IS NOT NULL AS INTEGER)) AS BIGINT) AS n_mismatch,
       CASE WHEN count(*) FILTER (WHERE deteriorated_composite
            <> CAST(coalesce(death_time, vasopressor_time, ventilation_time) IS NOT NULL AS INTEGER)) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM labels WHERE eligible = 1 GROUP BY horizon_hours
