-- Cognitive and physical activity shares per code (mean of element means), and the physical part.
WITH e AS (
  SELECT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, element_id, avg(data_value) AS m
  FROM work_activities WHERE data_value IS NOT NULL
  GROUP BY 1, 2
), g AS (
  SELECT soc,
         avg(m) FILTER (WHERE starts_with(element_id, '4.A.1.') OR starts_with(element_id, '4.A.2.')) AS cognitive_share,
         avg(m) FILTER (WHERE element_id IN ('4.A.3.a.1', '4.A.3.a.2')) AS physical_share
  FROM e GROUP BY soc
), s AS (
  SELECT count(cognitive_share) AS nc, count(physical_share) AS np FROM g
), f AS (
  SELECT soc,
         CASE WHEN s.nc = 0 THEN 0.5 ELSE cognitive_share END AS cognitive_share,
         CASE WHEN s.np = 0 THEN 0.5 ELSE physical_share END AS physical_share
  FROM g, s
)
SELECT soc, cognitive_share, physical_share,
       CASE WHEN cognitive_share + physical_share > 0
            THEN physical_share / (cognitive_share + physical_share) ELSE 0.5 END AS task_ratio
FROM f
