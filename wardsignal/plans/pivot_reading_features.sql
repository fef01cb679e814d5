-- Wide window statistics per cohort stay: vital then lab block, statistic-major.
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
wide AS (
    SELECT stay_id,
       avg(valuenum) FILTER (WHERE feature_name = 'dbp') AS dbp_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'gcs_eye') AS gcs_eye_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'gcs_motor') AS gcs_motor_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'gcs_verbal') AS gcs_verbal_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'heart_rate') AS heart_rate_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'resp_rate') AS resp_rate_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'sbp') AS sbp_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'spo2') AS spo2_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'temperature_f') AS temperature_f_mean,
       min(valuenum) FILTER (WHERE feature_name = 'dbp') AS dbp_min,
       min(valuenum) FILTER (WHERE feature_name = 'gcs_eye') AS gcs_eye_min,
       min(valuenum) FILTER (WHERE feature_name = 'gcs_motor') AS gcs_motor_min,
       min(valuenum) FILTER (WHERE feature_name = 'gcs_verbal') AS gcs_verbal_min,
       min(valuenum) FILTER (WHERE feature_name = 'heart_rate') AS heart_rate_min,
       min(valuenum) FILTER (WHERE feature_name = 'resp_rate') AS resp_rate_min,
       min(valuenum) FILTER (WHERE feature_name = 'sbp') AS sbp_min,
       min(valuenum) FILTER (WHERE feature_name = 'spo2') AS spo2_min,
       min(valuenum) FILTER (WHERE feature_name = 'temperature_f') AS temperature_f_min,
       max(valuenum) FILTER (WHERE feature_name = 'dbp') AS dbp_max,
       max(valuenum) FILTER (WHERE feature_name = 'gcs_eye') AS gcs_eye_max,
       max(valuenum) FILTER (WHERE feature_name = 'gcs_motor') AS gcs_motor_max,
       max(valuenum) FILTER (WHERE feature_name = 'gcs_verbal') AS gcs_verbal_max,
       max(valuenum) FILTER (WHERE feature_name = 'heart_rate') AS heart_rate_max,
       max(valuenum) FILTER (WHERE feature_name = 'resp_rate') AS resp_rate_max,
       max(valuenum) FILTER (WHERE feature_name = 'sbp') AS sbp_max,
       max(valuenum) FILTER (WHERE feature_name = 'spo2') AS spo2_max,
       max(valuenum) FILTER (WHERE feature_name = 'temperature_f') AS temperature_f_max,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'dbp') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'dbp') AS BIGINT) END AS dbp_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'gcs_eye') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'gcs_eye') AS BIGINT) END AS gcs_eye_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'gcs_motor') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'gcs_motor') AS BIGINT) END AS gcs_motor_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'gcs_verbal') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'gcs_verbal') AS BIGINT) END AS gcs_verbal_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'heart_rate') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'heart_rate') AS BIGINT) END AS heart_rate_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'resp_rate') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'resp_rate') AS BIGINT) END AS resp_rate_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'sbp') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'sbp') AS BIGINT) END AS sbp_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'spo2') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'spo2') AS BIGINT) END AS spo2_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'temperature_f') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'temperature_f') AS BIGINT) END AS temperature_f_count,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'dbp') AS dbp_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'gcs_eye') AS gcs_eye_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'gcs_motor') AS gcs_motor_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'gcs_verbal') AS gcs_verbal_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'heart_rate') AS heart_rate_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'resp_rate') AS resp_rate_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'sbp') AS sbp_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'spo2') AS spo2_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'temperature_f') AS temperature_f_last,
       avg(valuenum) FILTER (WHERE feature_name = 'bicarbonate') AS bicarbonate_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'creatinine') AS creatinine_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'lactate') AS lactate_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'platelets') AS platelets_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'potassium') AS potassium_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'sodium') AS sodium_mean,
       avg(valuenum) FILTER (WHERE feature_name = 'wbc') AS wbc_mean,
       min(valuenum) FILTER (WHERE feature_name = 'bicarbonate') AS bicarbonate_min,
       min(valuenum) FILTER (WHERE feature_name = 'creatinine') AS creatinine_min,
       min(valuenum) FILTER (WHERE feature_name = 'lactate') AS lactate_min,
       min(valuenum) FILTER (WHERE feature_name = 'platelets') AS platelets_min,
       min(valuenum) FILTER (WHERE feature_name = 'potassium') AS potassium_min,
       min(valuenum) FILTER (WHERE feature_name = 'sodium') AS sodium_min,
       min(valuenum) FILTER (WHERE feature_name = 'wbc') AS wbc_min,
       max(valuenum) FILTER (WHERE feature_name = 'bicarbonate') AS bicarbonate_max,
       max(valuenum) FILTER (WHERE feature_name = 'creatinine') AS creatinine_max,
       max(valuenum) FILTER (WHERE feature_name = 'lactate') AS lactate_max,
       max(valuenum) FILTER (WHERE feature_name = 'platelets') AS platelets_max,
       max(valuenum) FILTER (WHERE feature_name = 'potassium') AS potassium_max,
       max(valuenum) FILTER (WHERE feature_name = 'sodium') AS sodium_max,
       max(valuenum) FILTER (WHERE feature_name = 'wbc') AS wbc_max,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'bicarbonate') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'bicarbonate') AS BIGINT) END AS bicarbonate_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'creatinine') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'creatinine') AS BIGINT) END AS creatinine_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'lactate') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'lactate') AS BIGINT) END AS lactate_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'platelets') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'platelets') AS BIGINT) END AS platelets_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'potassium') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'potassium') AS BIGINT) END AS potassium_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'sodium') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'sodium') AS BIGINT) END AS sodium_count,
       CASE WHEN count(*) FILTER (WHERE feature_name = 'wbc') > 0 THEN CAST(count(*) FILTER (WHERE feature_name = 'wbc') AS BIGINT) END AS wbc_count,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'bicarbonate') AS bicarbonate_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'creatinine') AS creatinine_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'lactate') AS lactate_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'platelets') AS platelets_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'potassium') AS potassium_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'sodium') AS sodium_last,
       first(valuenum ORDER BY charttime DESC, valuenum DESC) FILTER (WHERE feature_name = 'wbc') AS wbc_last
    FROM plausible GROUP BY stay_id
)
SELECT c.stay_id, w.dbp_mean, w.gcs_eye_mean, w.gcs_motor_mean, w.gcs_verbal_mean, w.heart_rate_mean, w.resp_rate_mean, w.sbp_mean, w.spo2_mean, w.temperature_f_mean, w.dbp_min, w.gcs_eye_min, w.gcs_motor_min, w.gcs_verbal_min, w.heart_rate_min, w.resp_rate_min, w.sbp_min, w.spo2_min, w.temperature_f_min, w.dbp_max, w.gcs_eye_max, w.gcs_motor_max, w.gcs_verbal_max, w.heart_rate_max, w.resp_rate_max, w.sbp_max, w.spo2_max, w.temperature_f_max, w.dbp_count, w.gcs_eye_count, w.gcs_motor_count, w.gcs_verbal_count, w.heart_rate_count, w.resp_rate_count, w.sbp_count, w.spo2_count, w.temperature_f_count, w.dbp_last, w.gcs_eye_last, w.gcs_motor_last, w.gcs_verbal_last, w.heart_rate_last, w.resp_rate_last, w.sbp_last, w.spo2_last, w.temperature_f_last, w.bicarbonate_mean, w.creatinine_mean, w.lactate_mean, w.platelets_mean, w.potassium_mean, w.sodium_mean, w.wbc_mean, w.bicarbonate_min, w.creatinine_min, w.lactate_min, w.platelets_min, w.potassium_min, w.sodium_min, w.wbc_min, w.bicarbonate_max, w.creatinine_max, w.lactate_max, w.platelets_max, w.potassium_max, w.sodium_max, w.wbc_max, w.bicarbonate_count, w.creatinine_count, w.lactate_count, w.platelets_count, w.potassium_count, w.sodium_count, w.wbc_count, w.bicarbonate_last, w.creatinine_last, w.lactate_last, w.platelets_last, w.potassium_last, w.sodium_last, w.wbc_last
FROM cohort c LEFT JOIN wide w ON w.stay_id = c.stay_id
