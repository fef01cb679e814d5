-- Infusion and procedure rows whose lower-cased item label matches the outcome pattern.
WITH vaso_items AS (
    SELECT itemid FROM d_items
    WHERE regexp_matches(lower(label), 'norepinephrine|epinephrine|dopamine|dobutamine|vasopressin|phenylephrine')
), vent_items AS (
    SELECT itemid FROM d_items WHERE regexp_matches(lower(label), 'invasive.*vent|ventilation.*invasive')
)
SELECT 'vasopressor' AS kind, stay_id, itemid, starttime FROM inputevents WHERE itemid IN (SELECT itemid FROM vaso_items)
UNION ALL
SELECT 'ventilation', stay_id, itemid, starttime FROM procedureevents WHERE itemid IN (SELECT itemid FROM vent_items)
