-- uses: network_nodes, network_edges
WITH lines AS (
    SELECT unnest([1, -1]) AS sign, 1 AS section, 'header' AS kind,
           'nodedef>name Int,pearsCorCoef DOUBLE,signum INT' AS header
    UNION ALL BY NAME
    SELECT sign, 2 AS section, 'node' AS kind, gene_id AS gene_a, size AS value FROM network_nodes
    UNION ALL BY NAME
    SELECT unnest([1, -1]) AS sign, 3 AS section, 'header' AS kind,
           'edgedef>node1 Int,node2 Int,weight DOUBLE' AS header
    UNION ALL BY NAME
    SELECT sign, 4 AS section, 'edge' AS kind, gene_a, gene_b, weight AS value FROM network_edges
)
SELECT sign, row_number() OVER (PARTITION BY sign ORDER BY section, gene_a, gene_b) AS line_no,
       kind, header, gene_a, gene_b, value
FROM lines
