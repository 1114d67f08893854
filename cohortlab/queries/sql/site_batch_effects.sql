-- uses: cohort_facts
WITH facts AS (
    SELECT gene_id, substr(patient_id, 6, 2) AS site, expression,
           avg(expression) OVER (PARTITION BY gene_id) AS gene_mean,
           avg(expression) OVER at_site AS site_mean,
           min(expression) OVER at_site < max(expression) OVER at_site AS site_varies
    FROM cohort_facts
    WINDOW at_site AS (PARTITION BY gene_id, substr(patient_id, 6, 2))
), sums AS (
    SELECT gene_id, count(*) AS n, count(DISTINCT site) AS sites, bool_or(site_varies) AS any_site_varies,
           sum((site_mean - gene_mean) ^ 2) AS b, sum((expression - site_mean) ^ 2) AS w
    FROM facts
    GROUP BY gene_id
    HAVING sites >= 2 AND min(expression) < max(expression)
)
SELECT gene_id, n, sites, b / (b + w) AS site_share,
       CASE WHEN any_site_varies THEN (b / (sites - 1)) / (w / (n - sites)) END AS f_ratio
FROM sums
