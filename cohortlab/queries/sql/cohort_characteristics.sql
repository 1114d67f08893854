-- uses: clinical_clean
WITH patients AS (
    SELECT * FROM clinical_clean
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY gender_code, tumor_size, label, smoking, age, tumor_age
    ) = 1
), entries AS (
    UNPIVOT patients ON gender_code, age, smoking, tumor_size, tumor_age INTO NAME factor VALUE value
)
SELECT factor,
       count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1,
       avg(value) FILTER (label = 0) AS mean0, avg(value) FILTER (label = 1) AS mean1,
       median(value) FILTER (label = 0) AS median0, median(value) FILTER (label = 1) AS median1,
       CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END AS r
FROM (SELECT unnest(['gender_code', 'age', 'smoking', 'tumor_size', 'tumor_age']) AS factor)
LEFT JOIN entries USING (factor)
GROUP BY factor
