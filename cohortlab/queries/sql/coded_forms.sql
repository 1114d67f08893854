-- Every clinical row, exported or revised, with its coded values; null where a field is unusable.
-- uses: clinical_revision_merge
WITH forms AS (
    SELECT 'exported' AS origin, * FROM clinical_raw
    UNION ALL BY NAME
    SELECT 'revised' AS origin, * FROM clinical_revision_merge
), parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(field AS DOUBLE))
             THEN try_cast(field AS DOUBLE) END
        FOR field IN [pack_years, days_to_birth, age_at_diagnosis]
    ] AS numbers
    FROM forms
)
SELECT origin, record_uuid, patient_id, pack_years, days_to_birth, age_at_diagnosis, node_stage, tumor_stage,
       (CASE WHEN gender = 'Male' THEN 0 ELSE 1 END)::DOUBLE AS gender_code,
       (CASE WHEN tumor_stage = 'T0' THEN 0
             WHEN tumor_stage IN ('T1', 'T1a', 'T1b') THEN 0.25
             WHEN tumor_stage IN ('T2', 'T2a', 'T2b') THEN 0.5
             WHEN tumor_stage = 'T3' THEN 0.75
             WHEN tumor_stage = 'T4' THEN 1 END)::DOUBLE AS tumor_size,
       (CASE WHEN node_stage = 'N0' THEN 0 WHEN node_stage IN ('N1', 'N2', 'N3') THEN 1 END)::DOUBLE AS label,
       CASE WHEN smoking_history = 'Lifelong Non-smoker' THEN 0
            WHEN numbers[1] > -10 THEN numbers[1] / 100 END AS smoking,
       -numbers[2] / 36525 AS age,
       -numbers[2] / 365.25 - numbers[3] AS tumor_age
FROM parsed
