-- uses: cohort_facts, patient_kfold_split
WITH correlations AS (
    SELECT held_out.fold, gene_id, corr(expression, f.label) AS r
    FROM cohort_facts f
    JOIN patient_kfold_split s USING (file)
    JOIN (SELECT DISTINCT fold FROM patient_kfold_split) held_out ON held_out.fold <> s.fold
    GROUP BY ALL
    HAVING min(expression) < max(expression) AND min(f.label) < max(f.label)
), selected AS (
    SELECT fold, gene_id,
           (row_number() OVER (PARTITION BY fold ORDER BY round(abs(r), 9) DESC, gene_id))::INTEGER AS gene_rank, r
    FROM correlations
    QUALIFY gene_rank <= 100
)
SELECT *, (count(*) OVER (PARTITION BY gene_id))::INTEGER AS folds_selected FROM selected
