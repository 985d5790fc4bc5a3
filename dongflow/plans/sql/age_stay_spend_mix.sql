-- needs: market_dong_bridge, clean_market_area
WITH kept AS (
    SELECT * FROM living_people
    WHERE regexp_full_match(base_date_id, '[0-9]{8}') AND try_strptime(base_date_id, '%Y%m%d') IS NOT NULL
      AND dong_code IN (SELECT dong_code FROM clean_market_area)
),
cells AS (
    UNPIVOT (SELECT dong_code, COLUMNS('^(fe)?male_[1-7]') FROM kept) ON COLUMNS(* EXCLUDE dong_code) INTO NAME cell VALUE raw
),
people AS (
    SELECT dong_code,
           CASE WHEN regexp_matches(cell, '_(60|65|70)_') THEN '60_over' ELSE regexp_extract(cell, '_([1-5])', 1) || '0' END AS age_group,
           sum(CASE WHEN regexp_matches(raw, '[0-9]') THEN TRY_CAST(raw AS DOUBLE) END) AS population
    FROM cells GROUP BY ALL
),
amounts AS (
    UNPIVOT (SELECT market_code, COLUMNS('^age_.*_sales_amount$') FROM market_sales) ON COLUMNS(* EXCLUDE market_code) INTO NAME cell VALUE raw
),
sales AS (
    SELECT b.dong_code, regexp_extract(cell, '^age_(.*)_sales_amount$', 1) AS age_group,
           sum(CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN TRY_CAST(trunc(TRY_CAST(trim(raw) AS DECIMAL(38, 10))) AS BIGINT) END) AS sales_amount
    FROM amounts a JOIN market_dong_bridge b ON a.market_code = b.market_code GROUP BY ALL
),
mix AS (
    SELECT d.dong_code, d.dong_name, g.age_group, coalesce(p.population, 0) AS population, CAST(coalesce(s.sales_amount, 0) AS BIGINT) AS sales_amount
    FROM (SELECT dong_code, max(dong_name) AS dong_name FROM market_dong_bridge GROUP BY dong_code) d
    CROSS JOIN (SELECT unnest(['10', '20', '30', '40', '50', '60_over']) AS age_group) g
    LEFT JOIN people p ON p.dong_code = d.dong_code AND p.age_group = g.age_group
    LEFT JOIN sales s ON s.dong_code = d.dong_code AND s.age_group = g.age_group
),
shares AS (
    SELECT *, CASE WHEN sum(population) OVER w > 0 THEN population / sum(population) OVER w END AS population_share,
           CASE WHEN sum(sales_amount) OVER w > 0 THEN sales_amount / sum(sales_amount) OVER w END AS sales_share
    FROM mix WINDOW w AS (PARTITION BY dong_code)
)
SELECT *, CASE WHEN population_share > 0 THEN sales_share / population_share END AS spend_ratio FROM shares
