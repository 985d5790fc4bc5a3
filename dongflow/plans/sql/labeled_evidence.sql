-- needs: top_subway_inflow, top_living_population, top_stay_index, top_consumption_index, top_conversion_score, time_slot_pattern, dong_market_type, dong_service_sales_mix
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
    FROM time_slot_pattern
    UNION ALL
    SELECT 'Q7', 'dong_market_type', CAST(NULL AS INTEGER), '', dong_code, dong_name, market_type, avg_conversion_score,
           avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index, avg_conversion_score
    FROM dong_market_type
),
services AS (
    SELECT dong_code, array_to_string(list(service_type ORDER BY service_rank), '; ') AS top_service_types
    FROM dong_service_sales_mix
    WHERE service_rank <= 5 AND coalesce(trim(service_type), '') <> ''
    GROUP BY dong_code
),
best AS (
    SELECT dong_code, time_slot AS dominant_time_slot FROM (
        SELECT dong_code, time_slot, row_number() OVER (PARTITION BY dong_code ORDER BY rank, time_slot) AS rn
        FROM time_slot_pattern
    ) t WHERE rn = 1
)
SELECT r.question_no, r.question_key, r.rank, r.time_slot, r.dong_code, coalesce(r.dong_name, '') AS dong_name,
       coalesce(r.metric_name, '') AS metric_name, r.metric_value,
       r.avg_subway_inflow, r.avg_living_population, r.avg_stay_index, r.avg_consumption_index, r.avg_conversion_score,
       coalesce(t.market_type, '') AS market_type,
       CASE coalesce(t.market_type, '')
            WHEN 'night_type' THEN '야간형' WHEN 'overall_type' THEN '종합형'
            WHEN 'consumption_type' THEN '소비전환형' WHEN 'inflow_type' THEN '유입형'
            WHEN 'stay_type' THEN '체류형' WHEN 'general_type' THEN '일반형'
            ELSE coalesce(t.market_type, '') END AS market_type_label,
       coalesce(s.top_service_types, '') AS top_service_types,
       coalesce(b.dominant_time_slot, '') AS dominant_time_slot
FROM rows r
LEFT JOIN dong_market_type t ON r.dong_code = t.dong_code
LEFT JOIN services s ON r.dong_code = s.dong_code
LEFT JOIN best b ON r.dong_code = b.dong_code
