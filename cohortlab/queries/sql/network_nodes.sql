-- uses: top_genes, network_edges
SELECT gene_id, sign(r)::INTEGER AS sign, (abs(r) - 0.16) * 200 AS size,
       (SELECT count(*) FROM network_edges WHERE gene_id IN (gene_a, gene_b)) AS degree
FROM top_genes
WHERE round(r, 9) <> 0
