-- uses: expression_values
SELECT file,
       count(*) AS genes,
       count(*) / (SELECT count(DISTINCT gene_id) FROM expression_values) AS coverage,
       avg((expression = 0)::INTEGER) AS zero_share,
       sum(expression) AS total,
       quantile_cont(expression, 0.5) AS median,
       quantile_cont(expression, 0.75) AS upper_quartile,
       first(gene_id ORDER BY expression DESC, gene_id) AS top_gene
FROM expression_values
GROUP BY file
