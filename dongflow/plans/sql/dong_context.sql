-- needs: market_dong_bridge, dong_service_sales_mix, analysis_mart_quarter
WITH markets AS (
    SELECT dong_code, array_to_string(list_sort(list_distinct(list(market_name))), '; ') AS market_names
    FROM market_dong_bridge
    GROUP BY dong_code
),
services AS (
    SELECT dong_code, array_to_string(list(service_type ORDER BY service_rank), '; ') AS top_service_types
    FROM dong_service_sales_mix
    WHERE service_rank <= 5
    GROUP BY dong_code
),
bands AS (
    SELECT dong_code, time_slot AS dominant_time_slot FROM (
        SELECT dong_code, time_slot,
               row_number() OVER (PARTITION BY dong_code ORDER BY round(s, 9) DESC, time_slot) AS rn
        FROM (SELECT dong_code, time_slot, avg(conversion_score) AS s
              FROM analysis_mart_quarter GROUP BY dong_code, time_slot) x
        WHERE s IS NOT NULL
    ) y WHERE rn = 1
),
codes AS (
    SELECT dong_code FROM markets UNION SELECT dong_code FROM services UNION SELECT dong_code FROM bands
)
SELECT c.dong_code,
       coalesce(m.market_names, '') AS market_names,
       coalesce(s.top_service_types, '') AS top_service_types,
       coalesce(b.dominant_time_slot, '') AS dominant_time_slot
FROM codes c
LEFT JOIN markets m ON c.dong_code = m.dong_code
LEFT JOIN services s ON c.dong_code = s.dong_code
LEFT JOIN bands b ON c.dong_code = b.dong_code
