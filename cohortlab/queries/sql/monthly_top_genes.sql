-- uses: usable_lines, cohort_samples
WITH months AS (
    SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS previous
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM file_deliveries)
), known AS (
    SELECT month_start, previous, l.file, gene_id, min(expression) AS expression
    FROM usable_lines l
    JOIN file_deliveries USING (delivery_id)
    JOIN months ON date_trunc('month', received_at) <= month_start
    GROUP BY ALL
), correlations AS (
    SELECT month_start, previous, gene_id, count(*) AS n, corr(expression, label) AS r
    FROM known JOIN cohort_samples USING (file)
    GROUP BY ALL
    HAVING min(expression) < max(expression) AND min(label) < max(label)
), selected AS (
    SELECT *,
           (row_number() OVER (PARTITION BY month_start ORDER BY round(abs(r), 9) DESC, gene_id))::INTEGER AS gene_rank
    FROM correlations
    QUALIFY gene_rank <= 100
)
SELECT s.month_start, s.gene_id, s.gene_rank, s.n, s.r, p.gene_id IS NULL AS entered
FROM selected s LEFT JOIN selected p ON p.month_start = s.previous AND p.gene_id = s.gene_id
