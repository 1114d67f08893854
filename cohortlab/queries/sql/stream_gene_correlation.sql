-- uses: gene_label_correlation, top_genes
SELECT *, gene_id IN (SELECT gene_id FROM top_genes) AS selected FROM gene_label_correlation
