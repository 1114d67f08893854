-- uses: parsed_lines
WITH per_gene AS (
    SELECT file, gene_file, gene_id,
           count(*) AS seen, count(finite_count) AS finite, count(DISTINCT finite_count) AS counts
    FROM parsed_lines
    GROUP BY ALL
)
SELECT file, gene_file,
       sum(seen)::BIGINT AS lines,
       sum(if(gene_id IS NULL, seen, 0))::BIGINT AS bad_keys,
       sum(if(gene_id IS NULL, 0, seen - finite))::BIGINT AS bad_counts,
       count(gene_id) FILTER (finite > 0) AS genes,
       sum(if(gene_id IS NULL, 0, greatest(finite - 1, 0)))::BIGINT AS surplus_lines,
       count(gene_id) FILTER (counts > 1) AS conflicting_genes
FROM per_gene
GROUP BY ALL
