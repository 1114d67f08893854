WITH as_text AS (SELECT nullif(regexp_replace(COLUMNS(*), '[\t\r\n]', ' ', 'g'), '') FROM sample_map)
SELECT file, barcode, CASE WHEN length(barcode) >= 12 THEN substr(barcode, 1, 12) END AS patient_id
FROM as_text
WHERE trim(concat(file, barcode), ' ') <> ''
