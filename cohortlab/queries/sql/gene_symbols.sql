-- Every symbol under which the usable lines list a gene, with its number of files.
SELECT try_cast(split_part(gene_key, '|', 2) AS INTEGER) AS gene_id, split_part(gene_key, '|', 1) AS symbol,
       count(DISTINCT file) AS files
FROM expression_raw
WHERE NOT contains(file, '/') AND ends_with(file, 'genes.normalized_results') AND isfinite(normalized_count)
  AND regexp_full_match(split_part(gene_key, '|', 2), '[0-9]+') AND gene_id IS NOT NULL
GROUP BY ALL
