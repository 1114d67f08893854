-- uses: parsed_lines
SELECT file, delivery_id, gene_id, finite_count / 10000 AS expression
FROM parsed_lines
WHERE gene_file AND gene_id IS NOT NULL AND finite_count IS NOT NULL
