-- needs: clean_market_area, station_dong_bridge, analysis_mart_daily, analysis_mart_quarter
SELECT p.dong_code, count(*) AS rows,
       p.dong_code IN (SELECT dong_code FROM clean_market_area) AS has_market,
       p.dong_code IN (SELECT dong_code FROM station_dong_bridge) AS has_station,
       p.dong_code IN (SELECT dong_code FROM analysis_mart_daily) AS in_daily_mart,
       p.dong_code IN (SELECT dong_code FROM analysis_mart_quarter) AS in_quarter_mart
FROM living_people p
WHERE p.dong_code IS NOT NULL
GROUP BY p.dong_code
