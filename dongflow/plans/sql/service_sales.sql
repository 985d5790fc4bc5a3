-- needs: clean_market_sales, market_dong_bridge
SELECT b.dong_code, s.service_type, max(b.dong_name) AS dong_name,
       CAST(sum(s.sales_amount) AS BIGINT) AS sales_amount
FROM clean_market_sales s
JOIN market_dong_bridge b ON s.market_code = b.market_code
WHERE s.service_type IS NOT NULL
GROUP BY b.dong_code, s.service_type
