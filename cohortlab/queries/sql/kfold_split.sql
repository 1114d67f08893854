-- uses: holdout_split, cohort_samples
SELECT *, count(DISTINCT fold) OVER (PARTITION BY patient_id) > 1 AS shared_patient
FROM (
    SELECT file, patient_id, s.label, idx, ceil(5 * idx / count(*) OVER ())::INTEGER AS fold
    FROM holdout_split JOIN cohort_samples s USING (file)
)
