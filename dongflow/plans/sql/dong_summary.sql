-- needs: analysis_mart_quarter
SELECT dong_code, max(dong_name) AS dong_name,
       avg(subway_inflow) AS avg_subway_inflow,
       avg(living_population) AS avg_living_population,
       avg(stay_index) AS avg_stay_index,
       avg(consumption_index) AS avg_consumption_index,
       avg(conversion_score) AS avg_conversion_score
FROM analysis_mart_quarter
GROUP BY dong_code
