-- Each usable prediction with the numbers of positives and negatives that score at least as high,
-- exactly as high, and at all in its run.
-- uses: usable_predictions
SELECT *,
       count(*) FILTER (label = 1) OVER from_top AS tp, count(*) FILTER (label = 0) OVER from_top AS fp,
       count(*) FILTER (label = 1) OVER tied AS tied_p, count(*) FILTER (label = 0) OVER tied AS tied_n,
       count(*) FILTER (label = 1) OVER whole AS p, count(*) FILTER (label = 0) OVER whole AS n
FROM usable_predictions
WINDOW from_top AS (PARTITION BY run_id ORDER BY score DESC),
       tied AS (PARTITION BY run_id, score),
       whole AS (PARTITION BY run_id)
