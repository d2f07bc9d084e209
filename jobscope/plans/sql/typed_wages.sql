-- Every wage row: trimmed code, parsed text numbers, count of unparsable values.
SELECT regexp_replace(occ_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS soc, o_group,
       CASE WHEN regexp_full_match(replace(tot_emp, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(tot_emp, ',', '') AS DOUBLE) END AS tot_emp, CASE WHEN regexp_full_match(replace(h_mean, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(h_mean, ',', '') AS DOUBLE) END AS h_mean,
       CASE WHEN regexp_full_match(replace(h_median, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(h_median, ',', '') AS DOUBLE) END AS h_median, CASE WHEN regexp_full_match(replace(a_median, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(a_median, ',', '') AS DOUBLE) END AS a_median,
       CAST(CAST(tot_emp IS NOT NULL AND (CASE WHEN regexp_full_match(replace(tot_emp, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(tot_emp, ',', '') AS DOUBLE) END) IS NULL AS INTEGER) + CAST(h_mean IS NOT NULL AND (CASE WHEN regexp_full_match(replace(h_mean, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(h_mean, ',', '') AS DOUBLE) END) IS NULL AS INTEGER) + CAST(h_median IS NOT NULL AND (CASE WHEN regexp_full_match(replace(h_median, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(h_median, ',', '') AS DOUBLE) END) IS NULL AS INTEGER) + CAST(a_median IS NOT NULL AND (CASE WHEN regexp_full_match(replace(a_median, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(a_median, ',', '') AS DOUBLE) END) IS NULL AS INTEGER) AS INTEGER) AS unparsed
FROM oes_wages
