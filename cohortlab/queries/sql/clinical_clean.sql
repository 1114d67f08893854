-- uses: coded_forms
SELECT patient_id, gender_code, tumor_size, label, smoking, age, tumor_age
FROM coded_forms
WHERE origin = 'exported' AND patient_id IS NOT NULL AND tumor_size + label + smoking + tumor_age IS NOT NULL
