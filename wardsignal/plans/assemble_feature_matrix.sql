-- Every cohort stay with selected window statistics and static attributes.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn FROM icustays
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, first_careunit, intime, outtime,
           CAST((epoch_us(outtime) - epoch_us(intime)) // 3600000000 AS BIGINT) AS los_hours
    FROM ranked
    WHERE rn = 1 AND outtime IS NOT NULL AND (epoch_us(outtime) - epoch_us(intime)) // 3600000000 >= 12
),
items(src, itemid, feature_name, lo, hi) AS (
    VALUES ('vital', 220045, 'heart_rate', 20.0, 250.0), ('vital', 220179, 'sbp', 40.0, 260.0),
           ('vital', 220180, 'dbp', 20.0, 200.0), ('vital', 220210, 'resp_rate', 4.0, 60.0),
           ('vital', 220277, 'spo2', 50.0, 100.0), ('vital', 223761, 'temperature_f', 85.0, 110.0),
           ('vital', 220739, 'gcs_eye', 1.0, 4.0), ('vital', 223900, 'gcs_verbal', 1.0, 5.0),
           ('vital', 223901, 'gcs_motor', 1.0, 6.0),
           ('lab', 50813, 'lactate', 0.1, 30.0), ('lab', 51301, 'wbc', 0.1, 100.0),
           ('lab', 50912, 'creatinine', 0.1, 20.0), ('lab', 51265, 'platelets', 1.0, 1500.0),
           ('lab', 50882, 'bicarbonate', 5.0, 50.0), ('lab', 50971, 'potassium', 1.5, 9.0),
           ('lab', 50983, 'sodium', 100.0, 180.0)
),
wvit AS (
    SELECT c.stay_id, ce.itemid, ce.charttime, ce.valuenum, i.feature_name, i.lo, i.hi
    FROM chartevents ce JOIN items i ON ce.itemid = i.itemid AND i.src = 'vital'
    JOIN cohort c ON ce.stay_id = c.stay_id
    WHERE ce.valuenum IS NOT NULL AND ce.charttime BETWEEN c.intime AND c.intime + INTERVAL 6 HOUR
), wlab AS (
    SELECT c.stay_id, le.hadm_id, le.itemid, le.charttime, le.valuenum, i.feature_name, i.lo, i.hi
    FROM labevents le JOIN items i ON le.itemid = i.itemid AND i.src = 'lab'
    JOIN cohort c ON le.hadm_id = c.hadm_id
    WHERE le.valuenum IS NOT NULL AND le.charttime BETWEEN c.intime AND c.intime + INTERVAL 6 HOUR
), plausible AS (
    SELECT stay_id, feature_name, charttime, valuenum FROM wvit WHERE valuenum BETWEEN lo AND hi
    UNION ALL
    SELECT stay_id, feature_name, charttime, valuenum FROM wlab WHERE valuenum BETWEEN lo AND hi
),
st AS (
    SELECT c.stay_id, p.gender, p.anchor_age AS age, a.admission_type
    FROM cohort c JOIN patients p ON p.subject_id = c.subject_id JOIN admissions a ON a.hadm_id = c.hadm_id
), agg AS (
    SELECT stay_id,
           avg(valuenum) FILTER (WHERE feature_name = 'heart_rate') AS heart_rate_mean,
           first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'sbp') AS sbp_last,
           max(valuenum) FILTER (WHERE feature_name = 'lactate') AS lactate_max,
           CAST(count(*) FILTER (WHERE feature_name = 'lactate') AS BIGINT) AS lactate_count
    FROM plausible GROUP BY stay_id
)
SELECT c.stay_id, c.subject_id, g.heart_rate_mean, g.sbp_last, g.lactate_max,
       CASE WHEN g.lactate_count > 0 THEN g.lactate_count END AS lactate_count,
       CAST(coalesce(st.gender = 'M', false) AS INTEGER) AS gender, st.age, st.admission_type, c.first_careunit
FROM cohort c LEFT JOIN agg g ON g.stay_id = c.stay_id LEFT JOIN st ON st.stay_id = c.stay_id
