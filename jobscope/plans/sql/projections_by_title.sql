-- Projection rows without summary rows and non-numeric changes.
SELECT occupation, regexp_replace(replace(replace(lower(occupation), ',', ''), '-', ' '), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS occupation_norm, CASE WHEN regexp_full_match(pct_emp_change_2020_2030, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(pct_emp_change_2020_2030 AS DOUBLE) END AS pct_emp_change
FROM employment_projections
WHERE NOT coalesce(regexp_matches(occupation, '(?i)Total|occupations$'), false) AND (CASE WHEN regexp_full_match(pct_emp_change_2020_2030, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(pct_emp_change_2020_2030 AS DOUBLE) END) IS NOT NULL
