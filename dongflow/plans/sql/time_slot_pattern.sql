-- needs: analysis_mart_quarter
SELECT * FROM (
    SELECT time_slot,
           CAST(row_number() OVER (PARTITION BY time_slot ORDER BY round(avg_conversion_score, 9) DESC, dong_code) AS INTEGER) AS rank,
           dong_code, dong_name, avg_conversion_score, avg_subway_inflow, avg_living_population,
           avg_stay_index, avg_consumption_index
    FROM (
        SELECT time_slot, dong_code, max(dong_name) AS dong_name,
               avg(subway_inflow) AS avg_subway_inflow,
               avg(living_population) AS avg_living_population,
               avg(stay_index) AS avg_stay_index,
               avg(consumption_index) AS avg_consumption_index,
               avg(conversion_score) AS avg_conversion_score
        FROM analysis_mart_quarter
        GROUP BY time_slot, dong_code
    ) s
    WHERE avg_conversion_score IS NOT NULL
) t
WHERE rank <= 20
