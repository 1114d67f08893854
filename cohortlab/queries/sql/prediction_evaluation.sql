-- uses: roc_auc
SELECT model, setting, count(auc) AS runs, avg(auc) AS mean_auc, stddev_samp(auc) AS sd_auc,
       mean_auc - 1.959963984540054 * sd_auc / sqrt(runs) AS low,
       mean_auc + 1.959963984540054 * sd_auc / sqrt(runs) AS high,
       coalesce(sum(positives + negatives), 0)::BIGINT AS predictions,
       sum(positives) / predictions AS positive_share,
       sum(negatives) / predictions AS negative_share
FROM (SELECT run_id, model, coalesce(setting, 'default') AS setting FROM model_runs)
LEFT JOIN roc_auc USING (run_id)
GROUP BY model, setting
