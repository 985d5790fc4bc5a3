-- needs: people_by_dong_time, subway_by_dong_time
SELECT p.base_date, p.quarter_code, p.dong_code, p.dong_name, p.time_slot,
       s.subway_inflow, p.living_population,
       p.living_population / CAST(nullif(s.subway_inflow, 0) AS DOUBLE) AS stay_index
FROM people_by_dong_time p
JOIN subway_by_dong_time s
  ON p.base_date = s.transport_date AND p.dong_code = s.dong_code AND p.time_slot = s.time_slot
