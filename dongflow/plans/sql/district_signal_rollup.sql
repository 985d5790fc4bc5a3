-- needs: subway_by_dong_time, clean_market_sales, market_dong_bridge
WITH people AS (
    SELECT CAST(try_strptime(base_date_id, '%Y%m%d') AS DATE) AS day, lpad(hour_code, 2, '0') AS slot, substr(trim(dong_code), 1, 5) AS district,
           CASE WHEN regexp_matches(total_living_population, '[0-9]') THEN TRY_CAST(total_living_population AS DOUBLE) END AS value
    FROM living_people
    WHERE regexp_full_match(base_date_id, '[0-9]{8}') AND try_strptime(base_date_id, '%Y%m%d') IS NOT NULL AND dong_code IS NOT NULL
),
hourly AS (
    SELECT 'people' AS signal, day, slot, coalesce(district, 'ALL') AS district, sum(value) AS value
    FROM people GROUP BY GROUPING SETS ((day, slot, district), (day, slot))
    UNION ALL
    SELECT 'subway', transport_date, time_slot, coalesce(district, 'ALL'), sum(subway_inflow)
    FROM (SELECT *, substr(trim(dong_code), 1, 5) AS district FROM subway_by_dong_time)
    GROUP BY GROUPING SETS ((transport_date, time_slot, district), (transport_date, time_slot))
),
banded AS (
    SELECT *, year(day) || 'Q' || quarter(day) AS quarter_code,
           TRY_CAST(CASE WHEN regexp_full_match(slot, '\s*[+-]?[0-9]{1,9}\s*') THEN slot END AS INTEGER) AS h
    FROM hourly
),
means AS (
    SELECT signal, quarter_code, district,
           CASE WHEN h < 6 THEN '00_06' WHEN h < 11 THEN '06_11' WHEN h < 14 THEN '11_14' WHEN h < 17 THEN '14_17' WHEN h < 21 THEN '17_21' ELSE '21_24' END AS band,
           avg(value) AS value
    FROM banded WHERE h BETWEEN 0 AND 23 GROUP BY ALL
),
places AS (
    SELECT DISTINCT market_code, substr(trim(dong_code), 1, 5) AS district FROM market_dong_bridge
    UNION SELECT market_code, 'ALL' FROM market_dong_bridge
),
sales AS (
    SELECT quarter_code, district, time_slot AS band, CAST(sum(sales_amount) AS BIGINT) AS value
    FROM clean_market_sales JOIN places USING (market_code) GROUP BY ALL
),
keys AS (
    SELECT quarter_code, district, band FROM means UNION SELECT quarter_code, district, band FROM sales
),
wide AS (
    SELECT k.*, s.value AS subway_inflow, p.value AS living_population, m.value AS sales_amount
    FROM keys k
    LEFT JOIN (SELECT * FROM means WHERE signal = 'subway') s USING (quarter_code, district, band)
    LEFT JOIN (SELECT * FROM means WHERE signal = 'people') p USING (quarter_code, district, band)
    LEFT JOIN sales m USING (quarter_code, district, band)
)
SELECT quarter_code, district AS district_code,
       (SELECT max(trim(district_name)) FROM market_areas a WHERE trim(a.district_code) = district) AS district_name,
       band AS time_slot, subway_inflow, living_population, sales_amount,
       living_population / nullif(subway_inflow, 0) AS stay_index,
       sales_amount / nullif(living_population, 0) AS consumption_index
FROM wide
