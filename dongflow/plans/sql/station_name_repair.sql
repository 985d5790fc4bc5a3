-- needs: unmapped_inflow_audit, station_dong_bridge
WITH named AS (
    SELECT *, regexp_replace(nfc_normalize(station_name), '[\t-\r\x1c-\x1f\x{85}\pZ]+', '', 'g') AS unspaced FROM unmapped_inflow_audit
),
known AS (
    SELECT *, regexp_replace(nfc_normalize(station_name), '[\t-\r\x1c-\x1f\x{85}\pZ]+', '', 'g') AS unspaced FROM station_dong_bridge
),
matched AS (
    SELECT n.station_name, n.line_name, n.passengers, count(DISTINCT k.dong_code) AS dongs,
           min(k.station_name) AS matched_name, min(k.dong_code) AS dong_code
    FROM named n LEFT JOIN known k
      ON k.line_name = n.line_name
     AND CASE WHEN strpos(k.unspaced, '(') > 1 THEN split_part(k.unspaced, '(', 1) ELSE k.unspaced END
       = CASE WHEN strpos(n.unspaced, '(') > 1 THEN split_part(n.unspaced, '(', 1) ELSE n.unspaced END
    GROUP BY ALL
)
SELECT station_name, line_name,
       CASE dongs WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       CASE WHEN dongs = 1 THEN matched_name END AS matched_name,
       CASE WHEN dongs = 1 THEN dong_code END AS dong_code,
       passengers
FROM matched
