-- Job zone of each distinct pair scaled over all pairs.
WITH p AS (SELECT DISTINCT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, job_zone FROM job_zones),
s AS (SELECT min(CAST(job_zone AS DOUBLE)) AS lo, max(CAST(job_zone AS DOUBLE)) AS hi FROM p)
SELECT soc, job_zone, (CASE WHEN s.hi = s.lo THEN 0.5 ELSE (CAST(job_zone AS DOUBLE) - s.lo) / nullif(s.hi - s.lo, 0) END) AS career_investment
FROM p, s
