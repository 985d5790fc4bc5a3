-- needs: clean_market_area, clean_market_sales
SELECT m.market_code,
       array_to_string(list_sort(list_distinct(list(m.dong_code))), '; ') AS dong_codes,
       CAST(count(DISTINCT m.dong_code) AS INTEGER) AS dong_count,
       (SELECT CAST(sum(s.sales_amount) AS BIGINT) FROM clean_market_sales s WHERE s.market_code = m.market_code) AS sales_amount
FROM clean_market_area m
GROUP BY m.market_code
HAVING count(DISTINCT m.dong_code) >= 2
