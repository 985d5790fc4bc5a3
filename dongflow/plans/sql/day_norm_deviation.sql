-- needs: clean_people, clean_subway, station_dong_bridge
WITH daily AS (
    SELECT 'living_population' AS signal, base_date, dong_code, CAST(coalesce(sum(living_population), 0) AS DOUBLE) AS value
    FROM clean_people GROUP BY ALL
    UNION ALL
    SELECT 'subway_inflow', s.transport_date, b.dong_code, CAST(coalesce(sum(s.passenger_count), 0) AS DOUBLE)
    FROM clean_subway s
    JOIN (SELECT DISTINCT station_name, line_name, dong_code FROM station_dong_bridge) b ON s.station_name = b.station_name AND s.line_name = b.line_name
    GROUP BY ALL
),
norms AS (
    SELECT signal, dong_code, date_trunc('quarter', base_date) AS quarter_start, dayofweek(base_date) AS weekday, median(value) AS usual, count(*) AS days
    FROM daily GROUP BY ALL
)
SELECT d.signal, d.base_date, d.dong_code, d.value, n.usual, n.days, CASE WHEN n.usual > 0 THEN d.value / n.usual END AS ratio
FROM daily d
JOIN norms n ON n.signal = d.signal AND n.dong_code = d.dong_code
            AND n.quarter_start = date_trunc('quarter', d.base_date) AND n.weekday = dayofweek(d.base_date)
