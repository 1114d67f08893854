-- Every expression line with its gene id and its finite count; null where there is none.
SELECT file, delivery_id,
       NOT contains(file, '/') AND ends_with(file, 'genes.normalized_results') AS gene_file,
       CASE WHEN regexp_full_match(split_part(gene_key, '|', 2), '[0-9]+')
            THEN try_cast(split_part(gene_key, '|', 2) AS INTEGER) END AS gene_id,
       CASE WHEN isfinite(normalized_count) THEN normalized_count END AS finite_count
FROM expression_raw
