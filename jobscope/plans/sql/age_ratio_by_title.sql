-- Ratio of workers 55+ to 25-34 per title from the first usable workbook file.
WITH cells AS (
  SELECT DISTINCT file, row_idx, col_idx, value FROM age_cells WHERE sheet = 0
), top AS (
  SELECT file, row_idx, col_idx, lower(value) AS v FROM cells WHERE row_idx < 10
), flags AS (
  SELECT file, row_idx, col_idx,
         (contains(v, '25 to 34') OR contains(v, '25-34')) AS young,
         (contains(v, '55 to 64') OR contains(v, '55-64')) AS mid,
         (contains(v, '65 years') OR contains(v, '65 and')) AS old,
         contains(v, 'occupation') AS title
  FROM top
), hdr AS (
  SELECT f.file, CASE WHEN bool_or(young) AND bool_or(mid)
           THEN greatest(min(row_idx) FILTER (WHERE young), min(row_idx) FILTER (WHERE mid)) END AS header_row
  FROM (SELECT DISTINCT file FROM age_cells) f LEFT JOIN flags USING (file)
  GROUP BY f.file
), scanned AS (
  SELECT flags.* FROM flags JOIN hdr USING (file) WHERE flags.row_idx <= coalesce(hdr.header_row, 9)
), pos AS (
  SELECT file,
         arg_max(col_idx, row_idx * 1000000 + col_idx) FILTER (WHERE young) AS young_col,
         arg_max(col_idx, row_idx * 1000000 + col_idx) FILTER (WHERE mid) AS mid_col,
         arg_max(col_idx, row_idx * 1000000 + col_idx) FILTER (WHERE old) AS old_col,
         arg_min(col_idx, row_idx * 1000000 + col_idx) FILTER (WHERE title) AS title_col
  FROM scanned GROUP BY file
), headers AS (
  SELECT hdr.file, CAST(hdr.header_row AS INTEGER) AS header_row,
         CAST(coalesce(pos.title_col, 1) AS INTEGER) AS title_col,
         CAST(CASE WHEN hdr.header_row IS NOT NULL THEN pos.young_col END AS INTEGER) AS young_col,
         CAST(CASE WHEN hdr.header_row IS NOT NULL THEN pos.mid_col END AS INTEGER) AS mid_col,
         CAST(pos.old_col AS INTEGER) AS old_col
  FROM hdr LEFT JOIN pos USING (file)
), body AS (
  SELECT c.file, c.row_idx,
         max(c.value) FILTER (WHERE c.col_idx = h.title_col) AS occupation,
         max(c.value) FILTER (WHERE c.col_idx = h.young_col) AS young,
         max(c.value) FILTER (WHERE c.col_idx = h.mid_col) AS mid,
         max(c.value) FILTER (WHERE c.col_idx = h.old_col) AS old
  FROM cells c JOIN headers h ON c.file = h.file
  WHERE h.header_row IS NOT NULL AND c.row_idx > h.header_row
  GROUP BY c.file, c.row_idx
), agerows AS (
  SELECT file, CAST(row_idx AS INTEGER) AS row_idx, occupation,
         CASE WHEN (CASE WHEN young IN ('–', '-') THEN NULL ELSE CASE WHEN regexp_full_match(replace(young, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(young, ',', '') AS DOUBLE) END END) <> 0 THEN (CASE WHEN young IN ('–', '-') THEN NULL ELSE CASE WHEN regexp_full_match(replace(young, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(young, ',', '') AS DOUBLE) END END) END AS age_25_34,
         coalesce((CASE WHEN mid IN ('–', '-') THEN NULL ELSE CASE WHEN regexp_full_match(replace(mid, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(mid, ',', '') AS DOUBLE) END END), 0.0) + coalesce((CASE WHEN old IN ('–', '-') THEN NULL ELSE CASE WHEN regexp_full_match(replace(old, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(old, ',', '') AS DOUBLE) END END), 0.0) AS age_55_plus
  FROM body
  WHERE length(regexp_replace(occupation, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) > 0
    AND NOT coalesce(regexp_matches(occupation, '(?i)Total|occupations'), false)
), chosen AS (
  SELECT min(file) AS file FROM headers WHERE header_row IS NOT NULL
)
SELECT occupation, regexp_replace(replace(replace(lower(occupation), ',', ''), '-', ' '), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS occupation_norm, age_55_plus / age_25_34 AS age_ratio
FROM agerows JOIN chosen USING (file)
WHERE age_25_34 IS NOT NULL
