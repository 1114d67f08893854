-- uses: holdout_split
SELECT file, label, row_number() OVER (PARTITION BY label ORDER BY idx) AS class_idx,
       ceil(5 * class_idx / count(*) OVER (PARTITION BY label))::INTEGER AS fold
FROM holdout_split
