-- uses: coded_forms
SELECT tumor_size, label, count(*) AS patients
FROM (
    SELECT * FROM coded_forms
    WHERE origin = 'revised' AND tumor_size + label + smoking + tumor_age IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY gender_code, tumor_size, label) = 1
)
GROUP BY ALL
