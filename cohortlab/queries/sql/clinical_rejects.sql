-- uses: coded_forms
SELECT record_uuid, patient_id, failure[1] AS reason, failure[2] AS raw_value
FROM (
    SELECT *, CASE WHEN patient_id IS NULL THEN ['patient_id', patient_id]
                   WHEN smoking IS NULL THEN ['pack_years', pack_years]
                   WHEN age IS NULL THEN ['days_to_birth', days_to_birth]
                   WHEN tumor_age IS NULL THEN ['age_at_diagnosis', age_at_diagnosis]
                   WHEN label IS NULL THEN ['node_stage', node_stage]
                   WHEN tumor_size IS NULL THEN ['tumor_stage', tumor_stage] END AS failure
    FROM coded_forms
    WHERE origin = 'exported'
)
WHERE failure IS NOT NULL
