-- needs: subway_by_dong_time
SELECT dong_code, total_inflow, dropped_inflow,
       CASE WHEN total_inflow > 0 THEN CAST(dropped_inflow AS DOUBLE) / total_inflow END AS dropped_share
FROM (
    SELECT dong_code,
           CAST(coalesce(sum(subway_inflow), 0) AS BIGINT) AS total_inflow,
           CAST(coalesce(sum(CASE WHEN time_slot IN ('00_06', '24_after') THEN subway_inflow END), 0) AS BIGINT) AS dropped_inflow
    FROM subway_by_dong_time
    GROUP BY dong_code
) t
