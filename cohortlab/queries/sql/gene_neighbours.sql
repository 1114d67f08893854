-- Each edge of the genome-wide network, once from either end.
-- uses: genome_wide_coexpression
SELECT unnest([gene_a, gene_b]) AS gene_id, unnest([gene_b, gene_a]) AS neighbour, abs(weight) AS weight
FROM genome_wide_coexpression
