-- Mean rating per source, base code, element and scale over all releases.
WITH r AS (
  SELECT 'work_context' AS source, regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, element_id, scale_id, data_value FROM work_context WHERE data_value IS NOT NULL
  UNION ALL
  SELECT 'work_activities' AS source, regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, element_id, scale_id, data_value FROM work_activities WHERE data_value IS NOT NULL
  UNION ALL
  SELECT 'abilities' AS source, regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, element_id, scale_id, data_value FROM abilities WHERE data_value IS NOT NULL
)
SELECT source, soc, element_id, scale_id, avg(data_value) AS mean_value, CAST(count(*) AS BIGINT) AS "rows"
FROM r GROUP BY 1, 2, 3, 4
