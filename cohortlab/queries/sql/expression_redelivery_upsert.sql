-- uses: usable_lines
SELECT file, gene_id, min(expression) AS expression, delivery_id
FROM (
    SELECT l.* FROM usable_lines l JOIN file_deliveries d USING (delivery_id)
    QUALIFY rank() OVER (PARTITION BY l.file ORDER BY received_at DESC, delivery_id DESC) = 1
)
GROUP BY ALL
