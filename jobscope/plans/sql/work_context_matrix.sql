-- Mean CX rating per base code for the 26 index elements.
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
