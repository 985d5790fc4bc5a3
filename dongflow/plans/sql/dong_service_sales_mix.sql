-- needs: service_sales
SELECT dong_code, dong_name, service_type, service_rank, service_sales_amount,
       total_sales_amount, service_sales_ratio
FROM (
    SELECT dong_code, dong_name, service_type,
           CAST(row_number() OVER (PARTITION BY dong_code ORDER BY sales_amount DESC NULLS LAST, service_type) AS INTEGER) AS service_rank,
           sales_amount AS service_sales_amount,
           CAST(sum(sales_amount) OVER (PARTITION BY dong_code) AS BIGINT) AS total_sales_amount,
           CASE WHEN sum(sales_amount) OVER (PARTITION BY dong_code) > 0
                THEN CAST(sales_amount AS DOUBLE) / sum(sales_amount) OVER (PARTITION BY dong_code) END
               AS service_sales_ratio
    FROM service_sales
) t
WHERE service_rank <= 10
