-- Every distinct raw code across sources with base code, major group and source count.
WITH c AS (
  SELECT DISTINCT soc_code AS code FROM occupation_data WHERE soc_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT soc_code AS code FROM work_context WHERE soc_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT soc_code AS code FROM work_activities WHERE soc_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT soc_code AS code FROM abilities WHERE soc_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT soc_code AS code FROM job_zones WHERE soc_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT occ_code AS code FROM oes_wages WHERE occ_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT occ_code AS code FROM occupation_crosswalk WHERE occ_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT occ_code AS code FROM observed_exposure WHERE occ_code IS NOT NULL
  UNION ALL
  SELECT DISTINCT soc_code AS code FROM rated_exposure WHERE soc_code IS NOT NULL
), g AS (SELECT code, count(*) AS sources FROM c GROUP BY code)
SELECT code, regexp_replace(regexp_replace(code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, regexp_replace(regexp_replace(regexp_replace(code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', ''), '-[0-9]+$', '') AS major,
       CAST(sources AS BIGINT) AS sources
FROM g
