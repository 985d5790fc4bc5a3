-- needs: top_subway_inflow, top_living_population, top_stay_index, top_consumption_index, top_conversion_score, dong_context
WITH winners AS (
    SELECT dong_code, dong_name, 'subway_inflow' AS high_metric FROM top_subway_inflow WHERE rank = 1
    UNION ALL SELECT dong_code, dong_name, 'living_population' FROM top_living_population WHERE rank = 1
    UNION ALL SELECT dong_code, dong_name, 'stay_index' FROM top_stay_index WHERE rank = 1
    UNION ALL SELECT dong_code, dong_name, 'consumption_index' FROM top_consumption_index WHERE rank = 1
    UNION ALL SELECT dong_code, dong_name, 'conversion_score' FROM top_conversion_score WHERE rank = 1
)
SELECT w.dong_code, w.dong_name, w.high_metric,
       coalesce(c.market_names, '') AS market_names,
       coalesce(c.top_service_types, '') AS top_service_types,
       coalesce(c.dominant_time_slot, '') AS dominant_time_slot
FROM winners w LEFT JOIN dong_context c ON w.dong_code = c.dong_code
