-- uses: cohort_facts
WITH files AS (
    SELECT DISTINCT file, patient_id FROM cohort_facts
), shared AS (
    SELECT a.file AS file_a, b.file AS file_b, count(*) AS genes,
           CASE WHEN min(a.expression) < max(a.expression) AND min(b.expression) < max(b.expression)
                THEN corr(a.expression, b.expression) END AS r
    FROM cohort_facts a JOIN cohort_facts b USING (patient_id, gene_id)
    WHERE a.file < b.file
    GROUP BY a.file, b.file
)
SELECT a.file AS file_a, b.file AS file_b, a.patient_id, coalesce(genes, 0) AS shared_genes, r
FROM files a
JOIN files b ON a.patient_id = b.patient_id AND a.file < b.file
LEFT JOIN shared ON shared.file_a = a.file AND shared.file_b = b.file
