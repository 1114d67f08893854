WITH winners AS (
    SELECT * FROM clinical_revisions
    WHERE change_type IN ('upsert', 'withdraw') AND patient_id IS NOT NULL AND revised_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT DISTINCT patient_id, gender, tumor_stage, node_stage, smoking_history, pack_years, days_to_birth,
       age_at_diagnosis, revision_id
FROM (
    SELECT * FROM clinical_raw ANTI JOIN winners USING (patient_id) WHERE patient_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type = 'upsert'
)
