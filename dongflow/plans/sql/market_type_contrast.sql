-- needs: dong_market_type, service_sales, analysis_mart_quarter
WITH parts AS (
    SELECT 'service_type' AS aspect, dong_code, service_type AS category, coalesce(sales_amount, 0) AS part FROM service_sales
    UNION ALL
    SELECT 'time_slot', dong_code, time_slot, coalesce(avg(living_population), 0) FROM analysis_mart_quarter GROUP BY dong_code, time_slot
),
totals AS (
    SELECT aspect, dong_code, market_type, sum(part) AS total
    FROM parts JOIN dong_market_type USING (dong_code) GROUP BY ALL HAVING sum(part) > 0
),
-- Every remaining dong with every category that any of them has.
shares AS (
    SELECT t.aspect, t.market_type, t.dong_code, c.category, coalesce(p.part, 0) / t.total AS share
    FROM totals t
    JOIN (SELECT DISTINCT aspect, category FROM parts SEMI JOIN totals USING (aspect, dong_code)) c ON c.aspect = t.aspect
    LEFT JOIN parts p ON p.aspect = t.aspect AND p.dong_code = t.dong_code AND p.category = c.category
),
overall AS (SELECT aspect, category, avg(share) AS overall_share FROM shares GROUP BY ALL)
SELECT s.aspect, s.market_type, s.category, count(*) AS dongs, avg(s.share) AS share, o.overall_share,
       CASE WHEN o.overall_share > 0 THEN avg(s.share) / o.overall_share END AS lift
FROM shares s JOIN overall o ON s.aspect = o.aspect AND s.category = o.category
GROUP BY s.aspect, s.market_type, s.category, o.overall_share
