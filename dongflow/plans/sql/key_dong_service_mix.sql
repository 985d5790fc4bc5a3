-- needs: dong_service_sales_mix
WITH requested AS (
    SELECT CAST(pos AS INTEGER) AS position, name AS dong_name
    FROM (SELECT unnest(['역삼1동', '잠실6동', '여의동', '서교동', '방배2동', '불광1동', '제기동', '소공동', '가산동']) AS name,
                 unnest(range(1, 10)) AS pos)
),
picked AS (
    SELECT dong_name, service_type, service_sales_ratio,
           row_number() OVER (PARTITION BY dong_name ORDER BY service_rank, dong_code) AS k
    FROM dong_service_sales_mix
),
rendered AS (
    SELECT dong_name,
           array_to_string(list(service_type || ' ' ||
                                coalesce(printf('%.1f', service_sales_ratio * 100), 'nan') || '%' ORDER BY k), ', ') AS service_mix
    FROM picked WHERE k <= 5
    GROUP BY dong_name
)
SELECT r.position, r.dong_name, coalesce(m.service_mix, '') AS service_mix,
       CASE WHEN m.service_mix IS NULL THEN 'dong_service_sales_mix.csv에서 해당 행정동을 찾지 못함' ELSE '' END AS note
FROM requested r LEFT JOIN rendered m ON r.dong_name = m.dong_name
