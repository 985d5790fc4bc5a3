-- needs: clean_subway, station_dong_bridge
SELECT s.station_name, s.line_name,
       count(*) AS rows,
       CAST(coalesce(sum(s.passenger_count), 0) AS BIGINT) AS passengers,
       EXISTS (SELECT 1 FROM station_list l
               WHERE trim(l.station_name) = s.station_name AND trim(l.line_name) = s.line_name) AS in_station_list
FROM clean_subway s
WHERE s.boarding_type = '하차'
  AND NOT EXISTS (SELECT 1 FROM station_dong_bridge b
                  WHERE b.station_name = s.station_name AND b.line_name = s.line_name)
GROUP BY s.station_name, s.line_name
