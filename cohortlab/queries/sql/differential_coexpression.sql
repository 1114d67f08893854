-- uses: gene_pair_correlation, selected_pair_correlations
SELECT gene_a, gene_b, a.r AS r0, b.r AS r1,
       CASE WHEN a.n >= 4 AND b.n >= 4 AND abs(a.r) <= 0.999999 AND abs(b.r) <= 0.999999
            THEN (atanh(b.r) - atanh(a.r)) / sqrt(1 / (b.n - 3) + 1 / (a.n - 3)) END AS z
FROM gene_pair_correlation
LEFT JOIN (FROM selected_pair_correlations WHERE label = 0) a USING (gene_a, gene_b)
LEFT JOIN (FROM selected_pair_correlations WHERE label = 1) b USING (gene_a, gene_b)
