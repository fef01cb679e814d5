-- Per feature: decoded readings, dropped ones below / above range and the rate.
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
),
decoded AS (
    SELECT ce.itemid, ce.valuenum FROM chartevents ce WHERE ce.valuenum IS NOT NULL
    UNION ALL
    SELECT le.itemid, le.valuenum FROM labevents le WHERE le.valuenum IS NOT NULL AND le.hadm_id IS NOT NULL
)
SELECT i.feature_name, CAST(count(d.itemid) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE d.valuenum < i.lo OR d.valuenum > i.hi) AS BIGINT) AS n_dropped,
       CAST(count(*) FILTER (WHERE d.valuenum < i.lo) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE d.valuenum > i.hi) AS BIGINT) AS n_above,
       CASE WHEN count(d.itemid) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE d.valuenum < i.lo OR d.valuenum > i.hi) / count(d.itemid) END AS drop_rate
FROM items i LEFT JOIN decoded d ON d.itemid = i.itemid
GROUP BY i.feature_name
