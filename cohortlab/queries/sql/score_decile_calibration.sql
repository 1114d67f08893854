-- uses: placed_predictions
SELECT run_id, (10 * (p + n - tp - fp) // (p + n) + 1)::INTEGER AS decile,
       count(*) AS predictions, count(*) FILTER (label = 1) AS positives,
       min(score) AS min_score, max(score) AS max_score,
       avg(label) AS positive_rate, avg(label) / nullif(max(p / (p + n)), 0) AS lift
FROM placed_predictions
GROUP BY run_id, decile
