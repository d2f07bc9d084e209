-- Every dynamic-strength rating by base code, unaggregated.
SELECT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, data_value AS strength
FROM abilities WHERE element_id = '1.A.3.a.3'
