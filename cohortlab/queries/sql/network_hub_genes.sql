-- uses: expression_values, genome_wide_coexpression, gene_neighbours
WITH degrees AS (
    SELECT gene_id, count(neighbour) AS degree, coalesce(sum(weight), 0) AS strength
    FROM (SELECT DISTINCT gene_id FROM expression_values) LEFT JOIN gene_neighbours USING (gene_id)
    GROUP BY gene_id
), closed AS (
    SELECT gene_id, count(*) AS found
    FROM gene_neighbours a
    JOIN gene_neighbours b USING (gene_id)
    JOIN genome_wide_coexpression ON gene_a = a.neighbour AND gene_b = b.neighbour
    GROUP BY gene_id
)
SELECT gene_id, degree, strength, coalesce(found, 0) AS triangles,
       CASE WHEN degree >= 2 THEN triangles / (degree * (degree - 1) / 2) END AS clustering,
       rank() OVER (ORDER BY degree DESC) AS hub_rank
FROM degrees LEFT JOIN closed USING (gene_id)
