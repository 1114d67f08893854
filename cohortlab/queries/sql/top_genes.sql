-- uses: gene_label_correlation
SELECT gene_id, gene_rank, (row_number() OVER (ORDER BY gene_id))::INTEGER AS gene_order, r
FROM (
    SELECT *, (row_number() OVER (ORDER BY round(abs(r), 9) DESC, gene_id))::INTEGER AS gene_rank
    FROM gene_label_correlation
)
WHERE gene_rank <= 100
