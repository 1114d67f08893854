-- uses: cohort_facts
WITH patients AS (
    SELECT patient_id, row_number() OVER (ORDER BY md5('1447:' || patient_id), patient_id) AS patient_idx,
           count(*) OVER () AS m
    FROM (SELECT DISTINCT patient_id FROM cohort_facts)
)
SELECT DISTINCT file, patient_id, label, patient_idx, ceil(5 * patient_idx / m)::INTEGER AS fold
FROM cohort_facts JOIN patients USING (patient_id)
