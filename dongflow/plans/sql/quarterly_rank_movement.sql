-- needs: analysis_mart_quarter
WITH q AS (
    SELECT quarter_code, dong_code, max(dong_name) AS dong_name, avg(conversion_score) AS avg_conversion_score,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           CASE WHEN quarter_code LIKE '%Q1' THEN CAST(CAST(substr(quarter_code, 1, 4) AS INTEGER) - 1 AS VARCHAR) || 'Q4'
                ELSE substr(quarter_code, 1, 5) || CAST(CAST(substr(quarter_code, 6, 1) AS INTEGER) - 1 AS VARCHAR) END AS before
    FROM analysis_mart_quarter
    GROUP BY quarter_code, dong_code
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY quarter_code ORDER BY round(avg_conversion_score, 9) DESC NULLS LAST, dong_code) AS INTEGER) AS rank
    FROM q
)
SELECT r.quarter_code, r.dong_code, r.dong_name, r.rank, p.rank AS previous_rank, p.rank - r.rank AS rank_change,
       r.avg_conversion_score, r.sales_amount,
       CASE WHEN p.sales_amount > 0 THEN r.sales_amount / p.sales_amount END AS sales_ratio
FROM r LEFT JOIN r p ON p.dong_code = r.dong_code AND p.quarter_code = r.before
