WITH counts AS (
    SELECT run_id, fold,
           count(*) FILTER (label = 1 AND isfinite(score)) AS positives,
           count(*) FILTER (label = 0 AND isfinite(score)) AS negatives,
           count(*) - positives - negatives AS unusable
    FROM fold_predictions
    GROUP BY run_id, fold
)
SELECT *, positives / nullif(positives + negatives, 0) AS positive_share,
       negatives / nullif(positives + negatives, 0) AS negative_share,
       sum(positives) OVER whole / nullif(sum(positives + negatives) OVER whole, 0) AS run_positive_share
FROM counts
WINDOW whole AS (PARTITION BY run_id)
