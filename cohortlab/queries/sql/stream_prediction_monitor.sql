WITH calls AS (
    SELECT run_id, model, label,
           CASE WHEN isfinite(score) THEN score >= if(model = 'regression', 0.5, 0) END AS is_called
    FROM fold_predictions LEFT JOIN model_runs USING (run_id)
)
SELECT run_id, model,
       count(*) FILTER (is_called AND label = 1) AS tp, count(*) FILTER (is_called AND label = 0) AS fp,
       count(*) FILTER (NOT is_called AND label = 0) AS tn, count(*) FILTER (NOT is_called AND label = 1) AS fn,
       count(*) - tp - fp - tn - fn AS unusable,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
FROM calls
GROUP BY run_id, model
