-- Distinct (base code, job zone) pairs.
SELECT DISTINCT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, job_zone FROM job_zones
