-- uses: usable_predictions
WITH ranked AS (
    SELECT run_id, part, label,
           rank() OVER (PARTITION BY run_id, part ORDER BY score)
               + (count(*) OVER (PARTITION BY run_id, part, score) - 1) / 2 AS midrank
    FROM (SELECT *, unnest([NULL, fold]) AS part FROM usable_predictions)
), areas AS (
    SELECT run_id, part, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked
    GROUP BY run_id, part
), folds AS (
    SELECT run_id, avg(auc) AS mean_fold_auc, min(auc) AS min_fold_auc, max(auc) AS max_fold_auc
    FROM areas
    WHERE part IS NOT NULL
    GROUP BY run_id
)
SELECT * EXCLUDE (part) FROM areas JOIN folds USING (run_id) WHERE part IS NULL
