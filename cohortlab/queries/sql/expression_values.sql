-- uses: usable_lines
SELECT file, gene_id, min(expression) AS expression, count(*) AS measurements FROM usable_lines GROUP BY ALL
