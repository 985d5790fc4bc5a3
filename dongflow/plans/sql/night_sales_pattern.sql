-- needs: analysis_mart_quarter
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY night_sales_ratio DESC, total_sales_amount DESC, dong_code) AS INTEGER) AS rank,
           dong_code, dong_name, total_sales_amount, night_sales_amount, night_sales_ratio
    FROM (
        SELECT dong_code, dong_name, total_sales_amount, night_sales_amount,
               CAST(night_sales_amount AS DOUBLE) / total_sales_amount AS night_sales_ratio
        FROM (
            SELECT dong_code, max(dong_name) AS dong_name,
                   CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount,
                   CAST(coalesce(sum(CASE WHEN time_slot = '21_24' THEN sales_amount END), 0) AS BIGINT) AS night_sales_amount
            FROM analysis_mart_quarter
            GROUP BY dong_code
        ) a
        WHERE total_sales_amount > 0
    ) b
) t
WHERE rank <= 50
