-- needs: clean_market_sales, market_dong_bridge
SELECT s.quarter_code, b.dong_code, b.dong_name, s.time_slot,
       CAST(sum(s.sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(s.sales_count) AS BIGINT) AS sales_count
FROM clean_market_sales s
JOIN market_dong_bridge b ON s.market_code = b.market_code
GROUP BY 1, 2, 3, 4
