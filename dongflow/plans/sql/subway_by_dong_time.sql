-- needs: clean_subway, station_dong_bridge
SELECT s.transport_date,
       CAST(year(s.transport_date) AS VARCHAR) || 'Q' || CAST(quarter(s.transport_date) AS VARCHAR) AS quarter_code,
       b.dong_code, b.dong_name, s.time_slot,
       CAST(sum(s.passenger_count) AS BIGINT) AS subway_inflow
FROM clean_subway s
JOIN station_dong_bridge b ON s.station_name = b.station_name AND s.line_name = b.line_name
WHERE s.boarding_type = '하차'
GROUP BY 1, 2, 3, 4, 5
