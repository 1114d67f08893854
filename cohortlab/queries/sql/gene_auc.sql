-- uses: cohort_facts
WITH ranked AS (
    SELECT gene_id, label,
           rank() OVER (PARTITION BY gene_id ORDER BY expression)
               + (count(*) OVER (PARTITION BY gene_id, expression) - 1) / 2 AS midrank
    FROM cohort_facts
)
SELECT gene_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY gene_id
