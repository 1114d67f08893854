-- uses: top_genes, selected_pair_correlations
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, coalesce(p.n, 0) AS n, p.r
FROM top_genes a
JOIN top_genes b ON a.gene_id < b.gene_id
LEFT JOIN (FROM selected_pair_correlations WHERE label IS NULL) p ON p.gene_a = a.gene_id AND p.gene_b = b.gene_id
