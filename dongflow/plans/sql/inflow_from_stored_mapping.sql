-- needs: clean_subway, station_dong_mapping, station_dong_by_shape
WITH mapping AS (
    SELECT * FROM station_dong_mapping
    UNION ALL
    SELECT * FROM station_dong_by_shape s
    WHERE NOT EXISTS (SELECT 1 FROM station_dong_mapping m WHERE m.station_name = s.station_name AND m.line_name = s.line_name)
),
bridge AS (
    SELECT DISTINCT trim(station_name) AS station_name, trim(line_name) AS line_name, dong_code, trim(dong_name) AS dong_name
    FROM mapping WHERE dong_code IS NOT NULL
)
SELECT s.transport_date, year(s.transport_date) || 'Q' || quarter(s.transport_date) AS quarter_code,
       b.dong_code, b.dong_name, s.time_slot, CAST(sum(s.passenger_count) AS BIGINT) AS subway_inflow
FROM clean_subway s JOIN bridge b ON s.station_name = b.station_name AND s.line_name = b.line_name
GROUP BY ALL
