-- Header row and title / age-band columns of each age workbook file.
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
)
SELECT * FROM headers
