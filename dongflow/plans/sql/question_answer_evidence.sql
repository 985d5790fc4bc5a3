-- needs: top_subway_inflow, top_living_population, top_stay_index, top_consumption_index, top_conversion_score, time_slot_pattern, dong_market_type, dong_context
WITH rows AS (
    SELECT 'Q1' AS question_no, 'subway_inflow_top_dong' AS question_key, rank, '' AS time_slot, dong_code, dong_name,
           'avg_subway_inflow' AS metric_name, avg_subway_inflow AS metric_value,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM top_subway_inflow
    UNION ALL
    SELECT 'Q2', 'living_population_top_dong', rank, '', dong_code, dong_name, 'avg_living_population', avg_living_population,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM top_living_population
    UNION ALL
    SELECT 'Q3', 'stay_index_top_dong', rank, '', dong_code, dong_name, 'avg_stay_index', avg_stay_index,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM top_stay_index
    UNION ALL
    SELECT 'Q4', 'consumption_index_top_dong', rank, '', dong_code, dong_name, 'avg_consumption_index', avg_consumption_index,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM top_consumption_index
    UNION ALL
    SELECT 'Q5', 'conversion_score_top_dong', rank, '', dong_code, dong_name, 'avg_conversion_score', avg_conversion_score,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM top_conversion_score
    UNION ALL
    SELECT 'Q6', 'time_slot_strong_pattern', rank, time_slot, dong_code, dong_name, 'avg_conversion_score', avg_conversion_score,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM time_slot_pattern WHERE rank <= 10
    UNION ALL
    SELECT 'Q7', 'dong_market_type',
           CAST(row_number() OVER (ORDER BY round(avg_conversion_score, 9) DESC NULLS LAST, dong_code) AS INTEGER),
           '', dong_code, dong_name, market_type, avg_conversion_score,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM dong_market_type
)
SELECT r.*, coalesce(t.market_type, '') AS market_type,
       coalesce(c.market_names, '') AS market_names,
       coalesce(c.top_service_types, '') AS top_service_types,
       coalesce(c.dominant_time_slot, '') AS dominant_time_slot
FROM rows r
LEFT JOIN dong_market_type t ON r.dong_code = t.dong_code
LEFT JOIN dong_context c ON r.dong_code = c.dong_code
