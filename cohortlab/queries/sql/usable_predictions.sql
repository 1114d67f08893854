SELECT * FROM fold_predictions WHERE label IN (0, 1) AND isfinite(score)
