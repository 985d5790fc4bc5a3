-- needs: analysis_mart_quarter
WITH s AS (
    SELECT dong_code, max(dong_name) AS dong_name,
           avg(subway_inflow) AS avg_subway_inflow,
           avg(living_population) AS avg_living_population,
           avg(stay_index) AS avg_stay_index,
           avg(consumption_index) AS avg_consumption_index,
           avg(conversion_score) AS avg_conversion_score,
           avg(CASE WHEN time_slot = '21_24' THEN conversion_score END) AS night_conversion_score
    FROM analysis_mart_quarter
    GROUP BY dong_code
),
t AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY round(avg_subway_inflow, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS subway_inflow_tile,
           CAST(ntile(5) OVER (ORDER BY round(avg_stay_index, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS stay_index_tile,
           CAST(ntile(5) OVER (ORDER BY round(avg_consumption_index, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS consumption_index_tile,
           CAST(ntile(5) OVER (ORDER BY round(avg_conversion_score, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS conversion_score_tile,
           CAST(ntile(5) OVER (ORDER BY round(night_conversion_score, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS night_conversion_tile
    FROM s
)
SELECT dong_code, dong_name,
       CASE WHEN night_conversion_tile = 1 THEN 'night_type'
            WHEN conversion_score_tile = 1 THEN 'overall_type'
            WHEN consumption_index_tile = 1 THEN 'consumption_type'
            WHEN subway_inflow_tile = 1 AND stay_index_tile > 2 THEN 'inflow_type'
            WHEN stay_index_tile = 1 AND consumption_index_tile > 2 THEN 'stay_type'
            ELSE 'general_type' END AS market_type,
       avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index,
       avg_conversion_score, night_conversion_score,
       subway_inflow_tile, stay_index_tile, consumption_index_tile, conversion_score_tile,
       night_conversion_tile
FROM t
