-- Every pair of selected genes with its correlation in each class, and in both where label is null.
-- uses: feature_matrix
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, a.label, count(*) AS n,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
FROM feature_matrix a JOIN feature_matrix b ON a.file = b.file AND a.gene_id < b.gene_id
GROUP BY a.gene_id, b.gene_id, ROLLUP (a.label)
