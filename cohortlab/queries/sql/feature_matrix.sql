-- uses: cohort_facts, top_genes
WITH complete AS (
    SELECT * FROM cohort_facts JOIN top_genes USING (gene_id)
    QUALIFY count(*) OVER (PARTITION BY file) = (SELECT count(*) FROM top_genes)
)
SELECT file, gene_order + 5 AS position, gene_id, label, expression AS value FROM complete
UNION ALL
SELECT file, unnest([1, 2, 3, 4, 5]), NULL, label, unnest([gender_code, age, smoking, tumor_size, tumor_age])
FROM complete
WHERE gene_order = 1
