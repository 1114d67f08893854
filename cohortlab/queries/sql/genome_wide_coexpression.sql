-- uses: expression_values
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n, corr(a.expression, b.expression) AS weight
FROM expression_values a JOIN expression_values b ON a.file = b.file AND a.gene_id < b.gene_id
GROUP BY ALL
HAVING n >= 3 AND round(abs(weight), 9) > 0.5
   AND min(a.expression) < max(a.expression) AND min(b.expression) < max(b.expression)
