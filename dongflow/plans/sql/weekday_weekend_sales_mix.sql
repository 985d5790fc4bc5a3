-- needs: market_dong_bridge
SELECT *, CASE WHEN weekday_sales_amount + weekend_sales_amount > 0
               THEN weekend_sales_amount / (weekday_sales_amount + weekend_sales_amount) END AS weekend_sales_ratio
FROM (
    SELECT b.dong_code, max(b.dong_name) AS dong_name,
           CAST(sum(CASE WHEN regexp_full_match(trim(weekday_sales_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(weekday_sales_amount) AS DECIMAL(38, 10))) AS BIGINT) END) AS BIGINT) AS weekday_sales_amount,
           CAST(sum(CASE WHEN regexp_full_match(trim(weekend_sales_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(weekend_sales_amount) AS DECIMAL(38, 10))) AS BIGINT) END) AS BIGINT) AS weekend_sales_amount,
           CAST(sum(CASE WHEN regexp_full_match(trim(weekday_sales_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(weekday_sales_count) AS DECIMAL(38, 10))) AS BIGINT) END) AS BIGINT) AS weekday_sales_count,
           CAST(sum(CASE WHEN regexp_full_match(trim(weekend_sales_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(weekend_sales_count) AS DECIMAL(38, 10))) AS BIGINT) END) AS BIGINT) AS weekend_sales_count
    FROM market_sales s JOIN market_dong_bridge b ON s.market_code = b.market_code
    GROUP BY b.dong_code
)
