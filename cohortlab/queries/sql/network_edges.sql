-- uses: gene_pair_correlation, top_genes
SELECT gene_a, gene_b, sign(a.r)::INTEGER AS sign, p.r AS weight
FROM gene_pair_correlation p JOIN top_genes a ON a.gene_id = gene_a JOIN top_genes b ON b.gene_id = gene_b
WHERE round(a.r, 9) * round(b.r, 9) > 0 AND round(abs(p.r), 9) > 0.5
