-- needs: clean_subway, clean_market_sales, market_dong_bridge, station_dong_bridge, analysis_mart_quarter
WITH people AS (
    SELECT CASE WHEN regexp_full_match(base_date_id, '[0-9]{8}') THEN CAST(try_strptime(base_date_id, '%Y%m%d') AS DATE) END AS day, dong_code,
           TRY_CAST(CASE WHEN regexp_full_match(lpad(hour_code, 2, '0'), '\s*[+-]?[0-9]{1,9}\s*') THEN lpad(hour_code, 2, '0') END AS INTEGER) AS h,
           CASE WHEN regexp_matches(total_living_population, '[0-9]') THEN TRY_CAST(total_living_population AS DOUBLE) END AS amount
    FROM living_people
),
subway AS (
    SELECT *, CASE WHEN length(time_slot) = 2 THEN CAST(time_slot AS INTEGER) END AS h FROM clean_subway
),
delivered AS (
    SELECT 'living_population' AS signal, year(day) || 'Q' || quarter(day) AS quarter_code, h, NULL AS band, dong_code AS place, NULL AS line, amount
    FROM people WHERE day IS NOT NULL AND dong_code IS NOT NULL
    UNION ALL
    SELECT 'subway_inflow', year(transport_date) || 'Q' || quarter(transport_date), h, NULL, station_name, line_name, passenger_count FROM subway
    UNION ALL
    SELECT 'sales_amount', quarter_code, NULL, time_slot, market_code, NULL, sales_amount FROM clean_market_sales
),
banded AS (
    SELECT * REPLACE (CASE WHEN h >= 0 AND h < 6 THEN '00_06' WHEN h >= 6 AND h < 11 THEN '06_11' WHEN h >= 11 AND h < 14 THEN '11_14'
                           WHEN h >= 14 AND h < 17 THEN '14_17' WHEN h >= 17 AND h < 21 THEN '17_21' WHEN h >= 21 AND h < 24 THEN '21_24' ELSE band END AS band)
    FROM delivered
),
places AS (
    SELECT 'living_population' AS signal, dong_code AS place, '' AS line, dong_code, dong_name FROM market_dong_bridge
    UNION ALL SELECT 'sales_amount', market_code, '', dong_code, dong_name FROM market_dong_bridge
    UNION ALL SELECT 'subway_inflow', station_name, line_name, dong_code, dong_name FROM station_dong_bridge
),
marked AS (
    SELECT signal, quarter_code, coalesce(amount, 0) AS amount,
           (signal, place, CASE WHEN signal = 'subway_inflow' THEN line ELSE '' END) IN (SELECT (signal, place, line) FROM places) AS placed,
           (signal, place, CASE WHEN signal = 'subway_inflow' THEN line ELSE '' END, quarter_code, band) IN (
               SELECT (p.signal, p.place, p.line, m.quarter_code, m.time_slot)
               FROM places p JOIN analysis_mart_quarter m ON p.dong_code = m.dong_code AND p.dong_name = m.dong_name
           ) AS held
    FROM banded
)
SELECT *, CASE WHEN delivered > 0 THEN in_mart / delivered END AS mart_share
FROM (
    SELECT signal, quarter_code, count(*) AS delivered_rows, count(*) FILTER (placed) AS placed_rows, count(*) FILTER (held) AS mart_rows,
           CAST(sum(amount) AS DOUBLE) AS delivered, CAST(coalesce(sum(amount) FILTER (placed), 0) AS DOUBLE) AS placed, CAST(coalesce(sum(amount) FILTER (held), 0) AS DOUBLE) AS in_mart
    FROM marked GROUP BY signal, quarter_code
)
