-- needs: people_by_dong_time, subway_by_dong_time, sales_by_dong_time
WITH ph AS (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(time_slot, '\s*[+-]?[0-9]{1,9}\s*') THEN time_slot END AS INTEGER) AS h
    FROM people_by_dong_time
),
sh AS (
    SELECT *, TRY_CAST(CASE WHEN regexp_full_match(time_slot, '\s*[+-]?[0-9]{1,9}\s*') THEN time_slot END AS INTEGER) AS h
    FROM subway_by_dong_time
),
pb AS (
    SELECT quarter_code, dong_code, dong_name,
           CASE WHEN h >= 0 AND h < 6 THEN '00_06' WHEN h >= 6 AND h < 11 THEN '06_11'
                WHEN h >= 11 AND h < 14 THEN '11_14' WHEN h >= 14 AND h < 17 THEN '14_17'
                WHEN h >= 17 AND h < 21 THEN '17_21' WHEN h >= 21 AND h < 24 THEN '21_24' END AS band,
           avg(living_population) AS living_population
    FROM ph GROUP BY 1, 2, 3, 4
),
sb AS (
    SELECT quarter_code, dong_code, dong_name,
           CASE WHEN h >= 0 AND h < 6 THEN '00_06' WHEN h >= 6 AND h < 11 THEN '06_11'
                WHEN h >= 11 AND h < 14 THEN '11_14' WHEN h >= 14 AND h < 17 THEN '14_17'
                WHEN h >= 17 AND h < 21 THEN '17_21' WHEN h >= 21 AND h < 24 THEN '21_24' END AS band,
           avg(subway_inflow) AS subway_inflow
    FROM sh GROUP BY 1, 2, 3, 4
),
joined AS (
    SELECT sb.quarter_code, sb.dong_code, sb.dong_name, sb.band AS time_slot,
           CAST(sb.subway_inflow AS DOUBLE) AS subway_inflow,
           CAST(pb.living_population AS DOUBLE) AS living_population,
           sa.sales_amount, sa.sales_count
    FROM sb
    JOIN pb ON sb.quarter_code = pb.quarter_code AND sb.dong_code = pb.dong_code
           AND sb.dong_name = pb.dong_name AND sb.band = pb.band
    JOIN sales_by_dong_time sa ON sb.quarter_code = sa.quarter_code AND sb.dong_code = sa.dong_code
           AND sb.dong_name = sa.dong_name AND sb.band = sa.time_slot
    WHERE sb.band IS NOT NULL
),
moments AS (
    SELECT *,
           avg(subway_inflow) OVER w AS m1, stddev_pop(subway_inflow) OVER w AS s1,
           avg(living_population) OVER w AS m2, stddev_pop(living_population) OVER w AS s2,
           avg(sales_amount) OVER w AS m3, stddev_pop(sales_amount) OVER w AS s3
    FROM joined
    WINDOW w AS (PARTITION BY quarter_code, time_slot)
)
SELECT quarter_code, dong_code, dong_name, time_slot, subway_inflow, living_population,
       sales_amount, sales_count,
       living_population / nullif(subway_inflow, 0) AS stay_index,
       sales_amount / nullif(living_population, 0) AS consumption_index,
       (CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (subway_inflow - m1) / s1 END)
     + (CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (living_population - m2) / s2 END)
     + (CASE WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE (sales_amount - m3) / s3 END) AS conversion_score
FROM moments
