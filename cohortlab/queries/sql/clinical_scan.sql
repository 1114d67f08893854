WITH as_text AS (SELECT nullif(regexp_replace(COLUMNS(*), '[\t\r\n]', ' ', 'g'), '') FROM clinical_raw)
SELECT patient_id, gender, tumor_stage, node_stage, smoking_history, pack_years, days_to_birth, age_at_diagnosis
FROM as_text
WHERE trim(concat(*COLUMNS(*)), ' ') <> ''
