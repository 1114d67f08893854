-- uses: cohort_facts
SELECT gene_id, count(*) AS n, corr(expression, label) AS r
FROM cohort_facts
GROUP BY gene_id
HAVING min(expression) < max(expression) AND min(label) < max(label)
