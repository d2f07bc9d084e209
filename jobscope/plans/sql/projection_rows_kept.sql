-- Every projection row classified as kept, summary or non_numeric.
SELECT occupation, regexp_replace(replace(replace(lower(occupation), ',', ''), '-', ' '), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS occupation_norm,
       CASE WHEN coalesce(regexp_matches(occupation, '(?i)Total|occupations$'), false) THEN 'summary' WHEN (CASE WHEN regexp_full_match(pct_emp_change_2020_2030, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(pct_emp_change_2020_2030 AS DOUBLE) END) IS NULL THEN 'non_numeric' ELSE 'kept' END AS status,
       CASE WHEN coalesce(regexp_matches(occupation, '(?i)Total|occupations$'), false) THEN NULL ELSE CASE WHEN regexp_full_match(pct_emp_change_2020_2030, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(pct_emp_change_2020_2030 AS DOUBLE) END END AS pct_emp_change
FROM employment_projections
