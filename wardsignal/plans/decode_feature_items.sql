-- Feature-item readings with a value: vitals keyed by stay, labs by admission.
WITH items(src, itemid, feature_name, lo, hi) AS (
    VALUES ('vital', 220045, 'heart_rate', 20.0, 250.0), ('vital', 220179, 'sbp', 40.0, 260.0),
           ('vital', 220180, 'dbp', 20.0, 200.0), ('vital', 220210, 'resp_rate', 4.0, 60.0),
           ('vital', 220277, 'spo2', 50.0, 100.0), ('vital', 223761, 'temperature_f', 85.0, 110.0),
           ('vital', 220739, 'gcs_eye', 1.0, 4.0), ('vital', 223900, 'gcs_verbal', 1.0, 5.0),
           ('vital', 223901, 'gcs_motor', 1.0, 6.0),
           ('lab', 50813, 'lactate', 0.1, 30.0), ('lab', 51301, 'wbc', 0.1, 100.0),
           ('lab', 50912, 'creatinine', 0.1, 20.0), ('lab', 51265, 'platelets', 1.0, 1500.0),
           ('lab', 50882, 'bicarbonate', 5.0, 50.0), ('lab', 50971, 'potassium', 1.5, 9.0),
           ('lab', 50983, 'sodium', 100.0, 180.0)
)
SELECT 'vital' AS source, ce.stay_id AS key_id, ce.itemid, ce.charttime, ce.valuenum, i.feature_name
FROM chartevents ce JOIN items i ON ce.itemid = i.itemid AND i.src = 'vital' WHERE ce.valuenum IS NOT NULL
UNION ALL
SELECT 'lab', le.hadm_id, le.itemid, le.charttime, le.valuenum, i.feature_name
FROM labevents le JOIN items i ON le.itemid = i.itemid AND i.src = 'lab'
WHERE le.valuenum IS NOT NULL AND le.hadm_id IS NOT NULL
