-- Mean observed exposure per base code.
SELECT regexp_replace(regexp_replace(occ_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, avg(observed_exposure) AS observed_coverage
FROM observed_exposure GROUP BY 1
