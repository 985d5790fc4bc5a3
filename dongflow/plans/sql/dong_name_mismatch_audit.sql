-- needs: subway_by_dong_time, market_dong_bridge
WITH pairs AS (
    SELECT dong_code, dong_name, count(*) AS rows FROM subway_by_dong_time GROUP BY dong_code, dong_name
),
names AS (SELECT DISTINCT dong_code, dong_name FROM market_dong_bridge)
SELECT p.dong_code, p.dong_name,
       (SELECT array_to_string(list_sort(list(DISTINCT n.dong_name)), '; ') FROM names n WHERE n.dong_code = p.dong_code) AS market_names,
       p.rows,
       EXISTS (SELECT 1 FROM names n WHERE n.dong_code = p.dong_code
               AND replace(regexp_replace(nfc_normalize(n.dong_name), '^\s+|\s+$', '', 'g'), '.', '·')
                 = replace(regexp_replace(nfc_normalize(p.dong_name), '^\s+|\s+$', '', 'g'), '.', '·')) AS near_match
FROM pairs p
WHERE p.dong_code IN (SELECT dong_code FROM names)
  AND NOT EXISTS (SELECT 1 FROM names n WHERE n.dong_code = p.dong_code AND n.dong_name = p.dong_name)
