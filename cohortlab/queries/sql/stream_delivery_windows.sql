WITH timed AS (
    SELECT coalesce(lab, 'unknown') AS lab, file,
           date_trunc('week', coalesce(produced_at, received_at))::DATE AS week_start,
           (epoch_us(received_at) - epoch_us(coalesce(produced_at, received_at))) / 3600e6 AS delay
    FROM file_deliveries
)
SELECT lab, week_start, count(*) AS deliveries, count(DISTINCT file) AS files,
       count(*) FILTER (delay > 48) AS late_deliveries, max(delay) AS max_delay_hours
FROM timed
GROUP BY ALL
