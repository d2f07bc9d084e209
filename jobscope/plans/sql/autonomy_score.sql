-- Autonomy per code: three scaled and two inversely scaled context elements.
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
), s AS (
  SELECT min(e_4_C_3_a_4) AS lo0, max(e_4_C_3_a_4) AS hi0, count(e_4_C_3_a_4) AS n0,
         min(e_4_C_3_b_8) AS lo1, max(e_4_C_3_b_8) AS hi1, count(e_4_C_3_b_8) AS n1,
         min(e_4_C_3_a_2_b) AS lo2, max(e_4_C_3_a_2_b) AS hi2, count(e_4_C_3_a_2_b) AS n2,
         min(e_4_C_3_b_7) AS lo3, max(e_4_C_3_b_7) AS hi3, count(e_4_C_3_b_7) AS n3,
         min(e_4_C_3_d_3) AS lo4, max(e_4_C_3_d_3) AS hi4, count(e_4_C_3_d_3) AS n4
  FROM m
)
SELECT soc,
       CASE WHEN s.n0 + s.n1 + s.n2 + s.n3 + s.n4 = 0 THEN 0.5 ELSE ((coalesce((CASE WHEN s.hi0 = s.lo0 THEN 0.5 ELSE (e_4_C_3_a_4 - s.lo0) / nullif(s.hi0 - s.lo0, 0) END), 0.0) + coalesce((CASE WHEN s.hi1 = s.lo1 THEN 0.5 ELSE (e_4_C_3_b_8 - s.lo1) / nullif(s.hi1 - s.lo1, 0) END), 0.0) + coalesce((CASE WHEN s.hi2 = s.lo2 THEN 0.5 ELSE (e_4_C_3_a_2_b - s.lo2) / nullif(s.hi2 - s.lo2, 0) END), 0.0) + coalesce((1.0 - (CASE WHEN s.hi3 = s.lo3 THEN 0.5 ELSE (e_4_C_3_b_7 - s.lo3) / nullif(s.hi3 - s.lo3, 0) END)), 0.0) + coalesce((1.0 - (CASE WHEN s.hi4 = s.lo4 THEN 0.5 ELSE (e_4_C_3_d_3 - s.lo4) / nullif(s.hi4 - s.lo4, 0) END)), 0.0)) / nullif(CAST((CASE WHEN s.hi0 = s.lo0 THEN 0.5 ELSE (e_4_C_3_a_4 - s.lo0) / nullif(s.hi0 - s.lo0, 0) END) IS NOT NULL AS INTEGER) + CAST((CASE WHEN s.hi1 = s.lo1 THEN 0.5 ELSE (e_4_C_3_b_8 - s.lo1) / nullif(s.hi1 - s.lo1, 0) END) IS NOT NULL AS INTEGER) + CAST((CASE WHEN s.hi2 = s.lo2 THEN 0.5 ELSE (e_4_C_3_a_2_b - s.lo2) / nullif(s.hi2 - s.lo2, 0) END) IS NOT NULL AS INTEGER) + CAST((1.0 - (CASE WHEN s.hi3 = s.lo3 THEN 0.5 ELSE (e_4_C_3_b_7 - s.lo3) / nullif(s.hi3 - s.lo3, 0) END)) IS NOT NULL AS INTEGER) + CAST((1.0 - (CASE WHEN s.hi4 = s.lo4 THEN 0.5 ELSE (e_4_C_3_d_3 - s.lo4) / nullif(s.hi4 - s.lo4, 0) END)) IS NOT NULL AS INTEGER), 0)) END AS autonomy
FROM m, s
