-- uses: expression_values, cohort_samples
SELECT file, gene_id, expression, patient_id, gender_code, tumor_size, label, smoking, age, tumor_age
FROM expression_values JOIN cohort_samples USING (file)
