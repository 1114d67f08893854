-- uses: cohort_facts, top_genes
WITH correlations AS (
    SELECT gender_code::INTEGER AS gender_code, smoking > 0 AS smoker, gene_id,
           count(*) AS n, corr(expression, label) AS r
    FROM cohort_facts
    GROUP BY ALL
    HAVING min(expression) < max(expression) AND min(label) < max(label)
)
SELECT gender_code, smoker, gene_id,
       (row_number() OVER ranking)::INTEGER AS gene_rank,
       n, r, gene_id IN (SELECT gene_id FROM top_genes) AS selected_overall
FROM correlations
WINDOW ranking AS (PARTITION BY gender_code, smoker ORDER BY round(abs(r), 9) DESC, gene_id)
QUALIFY gene_rank <= 100
