-- needs: station_dong_mapping, station_dong_by_shape
SELECT coalesce(r.line_name, s.line_name) AS line_name,
       count(*) AS stations,
       count(*) FILTER (WHERE r.dong_code IS NOT NULL AND s.dong_code IS NOT NULL
                        AND r.dong_code = s.dong_code) AS agree,
       count(*) FILTER (WHERE r.dong_code IS NOT NULL AND s.dong_code IS NOT NULL
                        AND r.dong_code <> s.dong_code) AS differ,
       count(*) FILTER (WHERE r.dong_code IS NOT NULL AND s.dong_code IS NULL) AS reply_only,
       count(*) FILTER (WHERE r.dong_code IS NULL AND s.dong_code IS NOT NULL) AS shape_only,
       count(*) FILTER (WHERE r.dong_code IS NULL AND s.dong_code IS NULL) AS unassigned,
       count(*) FILTER (WHERE r.dong_code IS NOT NULL AND s.dong_code IS NOT NULL
                        AND r.dong_code = s.dong_code) / count(*) AS agreement_rate
FROM station_dong_mapping r
FULL OUTER JOIN station_dong_by_shape s
  ON r.station_name = s.station_name AND r.line_name = s.line_name
GROUP BY coalesce(r.line_name, s.line_name)
