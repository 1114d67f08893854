-- uses: clinical_clean
SELECT m.file, c.*, count(*) OVER (PARTITION BY m.file) AS pairings
FROM sample_map m JOIN clinical_clean c ON c.patient_id = substr(m.barcode, 1, 12)
WHERE m.file IS NOT NULL AND length(m.barcode) >= 12
QUALIFY row_number() OVER (
    PARTITION BY m.file ORDER BY patient_id, gender_code, tumor_size, label, smoking, age, tumor_age
) = 1
