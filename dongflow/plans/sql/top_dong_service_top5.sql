-- needs: service_sales, top_conversion_score
SELECT dong_code, dong_name, service_type, sales_amount, service_rank
FROM (
    SELECT dong_code, dong_name, service_type, sales_amount,
           CAST(row_number() OVER (PARTITION BY dong_code ORDER BY sales_amount DESC NULLS LAST, service_type) AS INTEGER) AS service_rank
    FROM service_sales
    WHERE dong_code IN (
        SELECT '11680640' UNION SELECT '11440660' UNION SELECT '11560540' UNION SELECT '11230545'
        UNION SELECT dong_code FROM top_conversion_score WHERE rank <= 10)
) t
WHERE service_rank <= 5
