-- needs: clean_people, market_dong_bridge
SELECT p.base_date,
       CAST(year(p.base_date) AS VARCHAR) || 'Q' || CAST(quarter(p.base_date) AS VARCHAR) AS quarter_code,
       p.dong_code, b.dong_name, p.time_slot,
       sum(p.living_population) AS living_population
FROM clean_people p
JOIN (SELECT DISTINCT dong_code, dong_name FROM market_dong_bridge) b ON p.dong_code = b.dong_code
GROUP BY 1, 2, 3, 4, 5
