-- uses: usable_predictions
SELECT run_id, fold, label, score FROM usable_predictions
