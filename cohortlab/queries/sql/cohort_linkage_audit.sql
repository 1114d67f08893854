-- uses: expression_values, clinical_clean
WITH links AS (
    SELECT DISTINCT file, substr(barcode, 1, 12) AS patient_id FROM sample_map WHERE length(barcode) >= 12
), files AS (
    SELECT file FROM sample_map WHERE file IS NOT NULL UNION SELECT file FROM expression_raw
), counted AS (
    SELECT file,
           (SELECT count(*) FROM expression_values v WHERE v.file = f.file) AS genes,
           (SELECT count(*) FROM links l WHERE l.file = f.file) AS patients,
           (SELECT count(*) FROM links l JOIN clinical_raw USING (patient_id) WHERE l.file = f.file) AS forms,
           (SELECT count(DISTINCT label)
            FROM links l JOIN clinical_clean USING (patient_id) WHERE l.file = f.file) AS labels
    FROM files f
)
SELECT file,
       CASE WHEN contains(file, '/') OR NOT ends_with(file, 'genes.normalized_results') THEN 'not_gene_file'
            WHEN genes = 0 THEN 'no_expression'
            WHEN patients = 0 THEN 'unmapped'
            WHEN forms = 0 THEN 'unknown_patient'
            WHEN labels = 0 THEN 'rejected_patient'
            ELSE 'included' END AS status,
       patients,
       labels = 2 AS label_conflict
FROM counted
