-- needs: analysis_mart_quarter, top_conversion_score
SELECT t.rank, m.quarter_code, m.dong_code, max(m.dong_name) AS dong_name, m.time_slot,
       avg(m.subway_inflow) AS subway_inflow,
       avg(m.living_population) AS living_population,
       CAST(sum(m.sales_amount) AS BIGINT) AS sales_amount,
       avg(m.stay_index) AS stay_index,
       avg(m.consumption_index) AS consumption_index,
       avg(m.conversion_score) AS conversion_score
FROM analysis_mart_quarter m
JOIN (SELECT rank, dong_code FROM top_conversion_score WHERE rank <= 10) t ON m.dong_code = t.dong_code
GROUP BY t.rank, m.quarter_code, m.dong_code, m.time_slot
