-- uses: feature_matrix, holdout_split
WITH entries AS (
    SELECT file, position, split, value FROM feature_matrix JOIN holdout_split USING (file)
), training AS (
    SELECT position, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS sd
    FROM entries
    WHERE split = 'train'
    GROUP BY position
)
SELECT file, position, split, coalesce((value - mean) / sd, 0) AS value FROM entries JOIN training USING (position)
