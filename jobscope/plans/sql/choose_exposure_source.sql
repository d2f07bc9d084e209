-- The observed-usage table is present with its columns, so it feeds the run.
SELECT 'observed_exposure' AS source, CAST(count(DISTINCT regexp_replace(regexp_replace(occ_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '')) AS BIGINT) AS codes
FROM observed_exposure
