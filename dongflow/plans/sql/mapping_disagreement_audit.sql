-- needs: station_dong_mapping, station_dong_by_shape
SELECT coalesce(r.station_name, s.station_name) AS station_name,
       coalesce(r.line_name, s.line_name) AS line_name,
       r.dong_code AS reply_dong_code,
       s.dong_code AS shape_dong_code,
       CASE WHEN r.dong_code IS NULL THEN 'shape_only'
            WHEN s.dong_code IS NULL THEN 'reply_only'
            ELSE 'differ' END AS status
FROM station_dong_mapping r
FULL OUTER JOIN station_dong_by_shape s
  ON r.station_name = s.station_name AND r.line_name = s.line_name
WHERE r.dong_code IS DISTINCT FROM s.dong_code
