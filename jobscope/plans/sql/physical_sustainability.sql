-- Physical sustainability per context row joined to task shares and every strength rating.
WITH m AS (
SELECT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.b') AS e_4_C_2_d_1_b,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.c') AS e_4_C_2_d_1_c,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.d') AS e_4_C_2_d_1_d,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.e') AS e_4_C_2_d_1_e,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.f') AS e_4_C_2_d_1_f,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.h') AS e_4_C_2_d_1_h,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.i') AS e_4_C_2_d_1_i,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.b.1.a') AS e_4_C_2_b_1_a,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.b.1.b') AS e_4_C_2_b_1_b,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.b.1.d') AS e_4_C_2_b_1_d,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.b.1.e') AS e_4_C_2_b_1_e,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.b.1.f') AS e_4_C_2_b_1_f,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.a') AS e_4_C_2_c_1_a,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.b') AS e_4_C_2_c_1_b,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.c') AS e_4_C_2_c_1_c,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.d') AS e_4_C_2_c_1_d,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.e') AS e_4_C_2_c_1_e,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.c.1.f') AS e_4_C_2_c_1_f,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.e.1.d') AS e_4_C_2_e_1_d,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.e.1.e') AS e_4_C_2_e_1_e,
       avg(data_value) FILTER (WHERE element_id = '4.C.2.d.1.a') AS e_4_C_2_d_1_a,
       avg(data_value) FILTER (WHERE element_id = '4.C.3.a.4') AS e_4_C_3_a_4,
       avg(data_value) FILTER (WHERE element_id = '4.C.3.b.8') AS e_4_C_3_b_8,
       avg(data_value) FILTER (WHERE element_id = '4.C.3.a.2.b') AS e_4_C_3_a_2_b,
       avg(data_value) FILTER (WHERE element_id = '4.C.3.b.7') AS e_4_C_3_b_7,
       avg(data_value) FILTER (WHERE element_id = '4.C.3.d.3') AS e_4_C_3_d_3
FROM work_context
WHERE scale_id = 'CX' AND data_value IS NOT NULL
GROUP BY 1
), toll AS (
  SELECT soc, ((coalesce(((coalesce(e_4_C_2_d_1_b, 0.0) + coalesce(e_4_C_2_d_1_c, 0.0) + coalesce(e_4_C_2_d_1_d, 0.0) + coalesce(e_4_C_2_d_1_e, 0.0) + coalesce(e_4_C_2_d_1_f, 0.0) + coalesce(e_4_C_2_d_1_h, 0.0) + coalesce(e_4_C_2_d_1_i, 0.0)) / nullif(CAST(e_4_C_2_d_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_c IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_f IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_h IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_i IS NOT NULL AS INTEGER), 0)), 0.0) + coalesce(((coalesce(e_4_C_2_b_1_a, 0.0) + coalesce(e_4_C_2_b_1_b, 0.0) + coalesce(e_4_C_2_b_1_d, 0.0) + coalesce(e_4_C_2_b_1_e, 0.0) + coalesce(e_4_C_2_b_1_f, 0.0) + coalesce(e_4_C_2_c_1_a, 0.0) + coalesce(e_4_C_2_c_1_b, 0.0) + coalesce(e_4_C_2_c_1_c, 0.0) + coalesce(e_4_C_2_c_1_d, 0.0) + coalesce(e_4_C_2_c_1_e, 0.0) + coalesce(e_4_C_2_c_1_f, 0.0)) / nullif(CAST(e_4_C_2_b_1_a IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_f IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_a IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_c IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_f IS NOT NULL AS INTEGER), 0)), 0.0) + coalesce(((coalesce(e_4_C_2_e_1_d, 0.0) + coalesce(e_4_C_2_e_1_e, 0.0)) / nullif(CAST(e_4_C_2_e_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_e_1_e IS NOT NULL AS INTEGER), 0)), 0.0)) / nullif(CAST(((coalesce(e_4_C_2_d_1_b, 0.0) + coalesce(e_4_C_2_d_1_c, 0.0) + coalesce(e_4_C_2_d_1_d, 0.0) + coalesce(e_4_C_2_d_1_e, 0.0) + coalesce(e_4_C_2_d_1_f, 0.0) + coalesce(e_4_C_2_d_1_h, 0.0) + coalesce(e_4_C_2_d_1_i, 0.0)) / nullif(CAST(e_4_C_2_d_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_c IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_f IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_h IS NOT NULL AS INTEGER) + CAST(e_4_C_2_d_1_i IS NOT NULL AS INTEGER), 0)) IS NOT NULL AS INTEGER) + CAST(((coalesce(e_4_C_2_b_1_a, 0.0) + coalesce(e_4_C_2_b_1_b, 0.0) + coalesce(e_4_C_2_b_1_d, 0.0) + coalesce(e_4_C_2_b_1_e, 0.0) + coalesce(e_4_C_2_b_1_f, 0.0) + coalesce(e_4_C_2_c_1_a, 0.0) + coalesce(e_4_C_2_c_1_b, 0.0) + coalesce(e_4_C_2_c_1_c, 0.0) + coalesce(e_4_C_2_c_1_d, 0.0) + coalesce(e_4_C_2_c_1_e, 0.0) + coalesce(e_4_C_2_c_1_f, 0.0)) / nullif(CAST(e_4_C_2_b_1_a IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_b_1_f IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_a IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_b IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_c IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_e IS NOT NULL AS INTEGER) + CAST(e_4_C_2_c_1_f IS NOT NULL AS INTEGER), 0)) IS NOT NULL AS INTEGER) + CAST(((coalesce(e_4_C_2_e_1_d, 0.0) + coalesce(e_4_C_2_e_1_e, 0.0)) / nullif(CAST(e_4_C_2_e_1_d IS NOT NULL AS INTEGER) + CAST(e_4_C_2_e_1_e IS NOT NULL AS INTEGER), 0)) IS NOT NULL AS INTEGER), 0)) - 0.2 * coalesce(e_4_C_2_d_1_a, 0.0) AS physical_toll FROM m
), e AS (
  SELECT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, element_id, avg(data_value) AS m
  FROM work_activities WHERE data_value IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT soc, avg(m) FILTER (WHERE element_id IN ('4.A.3.a.1', '4.A.3.a.2')) AS physical_share
  FROM e GROUP BY soc
), gs AS (SELECT count(physical_share) AS np FROM g),
tasks AS (SELECT soc, CASE WHEN gs.np = 0 THEN 0.5 ELSE physical_share END AS physical_share FROM g, gs),
strength AS (
  SELECT regexp_replace(regexp_replace(soc_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '\.[0-9]+$', '') AS soc, data_value AS strength FROM abilities WHERE element_id = '1.A.3.a.3'
), p AS (
  SELECT toll.soc, toll.physical_toll, tasks.physical_share, strength.strength
  FROM toll LEFT JOIN tasks USING (soc) LEFT JOIN strength USING (soc)
), s1 AS (
  SELECT min(physical_toll) AS lo_t, max(physical_toll) AS hi_t,
         median(physical_share) AS med_s, min(physical_share) AS lo_s, max(physical_share) AS hi_s,
         median(strength) AS med_g, min(strength) AS lo_g, max(strength) AS hi_g
  FROM p
), q AS (
  SELECT p.soc, p.strength,
         ((coalesce((CASE WHEN s1.hi_t = s1.lo_t THEN 0.5 ELSE (p.physical_toll - s1.lo_t) / nullif(s1.hi_t - s1.lo_t, 0) END), 0.0) + coalesce((CASE WHEN s1.hi_s = s1.lo_s THEN 0.5 ELSE (coalesce(p.physical_share, s1.med_s) - s1.lo_s) / nullif(s1.hi_s - s1.lo_s, 0) END), 0.0) + coalesce((CASE WHEN s1.hi_g = s1.lo_g THEN 0.5 ELSE (coalesce(p.strength, s1.med_g) - s1.lo_g) / nullif(s1.hi_g - s1.lo_g, 0) END), 0.0)) / nullif(CAST((CASE WHEN s1.hi_t = s1.lo_t THEN 0.5 ELSE (p.physical_toll - s1.lo_t) / nullif(s1.hi_t - s1.lo_t, 0) END) IS NOT NULL AS INTEGER) + CAST((CASE WHEN s1.hi_s = s1.lo_s THEN 0.5 ELSE (coalesce(p.physical_share, s1.med_s) - s1.lo_s) / nullif(s1.hi_s - s1.lo_s, 0) END) IS NOT NULL AS INTEGER) + CAST((CASE WHEN s1.hi_g = s1.lo_g THEN 0.5 ELSE (coalesce(p.strength, s1.med_g) - s1.lo_g) / nullif(s1.hi_g - s1.lo_g, 0) END) IS NOT NULL AS INTEGER), 0)) AS mm
  FROM p, s1
), s2 AS (SELECT min(mm) AS lo, max(mm) AS hi FROM q)
SELECT soc, strength, 1.0 - (CASE WHEN s2.hi = s2.lo THEN 0.5 ELSE (mm - s2.lo) / nullif(s2.hi - s2.lo, 0) END) AS physical_sustainability
FROM q, s2
