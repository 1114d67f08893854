-- uses: prediction_evaluation
WITH pairs AS (
    SELECT a.model AS model_a, a.setting AS setting_a, b.model AS model_b, b.setting AS setting_b,
           a.mean_auc - b.mean_auc AS difference, sqrt(a.sd_auc ^ 2 / a.runs + b.sd_auc ^ 2 / b.runs) AS se
    FROM prediction_evaluation a JOIN prediction_evaluation b ON [a.model, a.setting] < [b.model, b.setting]
    WHERE a.runs >= 2 AND b.runs >= 2
)
SELECT *, difference - 1.959963984540054 * se AS low, difference + 1.959963984540054 * se AS high,
       CASE WHEN low > 0 THEN 'a' WHEN high < 0 THEN 'b' ELSE 'neither' END AS better
FROM pairs
