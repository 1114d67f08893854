-- uses: expression_values, gene_neighbours
WITH RECURSIVE reached(origin, gene_id) AS (
    SELECT DISTINCT gene_id, gene_id FROM expression_values
    UNION
    SELECT origin, neighbour FROM reached JOIN gene_neighbours USING (gene_id)
)
SELECT gene_id, min(origin) AS module_id, count(*) AS module_size FROM reached GROUP BY gene_id
