-- uses: cohort_facts
WITH classes AS (
    SELECT gene_id, label, count(*) AS n, avg(expression) AS mean,
           CASE WHEN min(expression) < max(expression) THEN stddev_samp(expression) WHEN count(*) > 1 THEN 0 END AS sd
    FROM cohort_facts
    GROUP BY gene_id, label
)
SELECT gene_id, coalesce(a.n, 0) AS n0, coalesce(b.n, 0) AS n1,
       a.mean AS mean0, b.mean AS mean1, a.sd AS sd0, b.sd AS sd1,
       CASE WHEN a.mean > 0 AND b.mean > 0 THEN b.mean / a.mean END AS fold_change,
       (b.mean - a.mean) / nullif(sqrt(b.sd ^ 2 / b.n + a.sd ^ 2 / a.n), 0) AS t
FROM (FROM classes WHERE label = 0) a FULL JOIN (FROM classes WHERE label = 1) b USING (gene_id)
