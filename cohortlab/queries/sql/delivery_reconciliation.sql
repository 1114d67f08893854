WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY file ORDER BY received_at, delivery_id) AS arrival_no FROM file_deliveries
), counted AS (
    SELECT delivery_id, count(*) AS found FROM expression_raw GROUP BY ALL
)
SELECT delivery_id, file, declared_lines, coalesce(found, 0) AS lines,
       CASE WHEN arrival_no IS NULL THEN 'unlisted'
            WHEN found IS NULL THEN 'empty'
            WHEN declared_lines IS NULL THEN 'undeclared'
            WHEN found < declared_lines THEN 'short'
            WHEN found > declared_lines THEN 'long'
            ELSE 'complete' END AS status,
       arrival_no
FROM listed FULL JOIN counted USING (delivery_id)
