-- needs: people_by_dong_time, subway_by_dong_time, market_dong_bridge
WITH people AS (
    SELECT quarter_code, dong_code, dong_name, CASE WHEN isodow(base_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, avg(living_population) AS living_population
    FROM people_by_dong_time WHERE length(time_slot) = 2 AND time_slot BETWEEN '06' AND '23' GROUP BY ALL
),
subway AS (
    SELECT quarter_code, dong_code, dong_name, CASE WHEN isodow(transport_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, avg(subway_inflow) AS subway_inflow
    FROM subway_by_dong_time WHERE length(time_slot) = 2 AND time_slot BETWEEN '06' AND '23' GROUP BY ALL
),
raw_amounts AS (
    SELECT substr(quarter_code_raw, 1, 4) || 'Q' || substr(quarter_code_raw, 5, 1) AS quarter_code, market_code,
           unnest(['weekday', 'weekend']) AS day_type, unnest([weekday_sales_amount, weekend_sales_amount]) AS raw
    FROM market_sales
),
sales AS (
    SELECT a.quarter_code, b.dong_code, b.dong_name, a.day_type,
           CAST(sum(CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(raw) AS DECIMAL(38, 10))) AS BIGINT) END) AS BIGINT) AS sales_amount
    FROM raw_amounts a JOIN market_dong_bridge b ON a.market_code = b.market_code GROUP BY ALL
),
calendar AS (
    SELECT year(day) || 'Q' || quarter(day) AS quarter_code, CASE WHEN isodow(day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS days
    FROM (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2059-12-31', INTERVAL 1 DAY)) AS day) GROUP BY ALL
),
joined AS (
    SELECT quarter_code, dong_code, dong_name, day_type, subway_inflow, living_population, sales_amount, sales_amount / days AS sales_per_day
    FROM subway JOIN people USING (quarter_code, dong_code, dong_name, day_type) JOIN sales USING (quarter_code, dong_code, dong_name, day_type)
    JOIN calendar USING (quarter_code, day_type)
)
SELECT *, living_population / nullif(subway_inflow, 0) AS stay_index, sales_per_day / nullif(living_population, 0) AS consumption_index,
       CASE WHEN coalesce(stddev_pop(subway_inflow) OVER w, 0) = 0 THEN 0 ELSE (subway_inflow - avg(subway_inflow) OVER w) / stddev_pop(subway_inflow) OVER w END
     + CASE WHEN coalesce(stddev_pop(living_population) OVER w, 0) = 0 THEN 0 ELSE (living_population - avg(living_population) OVER w) / stddev_pop(living_population) OVER w END
     + CASE WHEN coalesce(stddev_pop(sales_per_day) OVER w, 0) = 0 THEN 0 ELSE (sales_per_day - avg(sales_per_day) OVER w) / stddev_pop(sales_per_day) OVER w END AS conversion_score
FROM joined WINDOW w AS (PARTITION BY quarter_code, day_type)
