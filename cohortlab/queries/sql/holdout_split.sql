-- uses: feature_matrix
SELECT file, label, row_number() OVER (ORDER BY md5('1447:' || file), file) AS idx,
       if(idx < count(*) OVER () // 5, 'test', 'train') AS split
FROM feature_matrix
WHERE position = 1
