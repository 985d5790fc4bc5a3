-- needs: geocode_reply_parse
WITH named AS (
    SELECT regexp_replace(station_name, '^\s+|\s+$', '', 'g') AS station_name,
           regexp_replace(line_name, '^\s+|\s+$', '', 'g') AS line_name,
           regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat_text,
           regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon_text,
           station_id
    FROM station_list
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY station_name, line_name
                   ORDER BY coalesce(CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]{1,18}')
                                          THEN TRY_CAST(trim(station_id) AS BIGINT) END,
                                     9223372036854775807),
                            station_id) AS rn
        FROM named
        WHERE coalesce(station_name, '') <> '' AND coalesce(line_name, '') <> ''
    ) t WHERE rn = 1
),
replies AS (
    SELECT * FROM (
        SELECT regexp_replace(station_name, '^\s+|\s+$', '', 'g') AS sn,
               regexp_replace(line_name, '^\s+|\s+$', '', 'g') AS ln,
               request_x, request_y, outcome, dong_code, dong_name,
               row_number() OVER (
                   PARTITION BY regexp_replace(station_name, '^\s+|\s+$', '', 'g'),
                                regexp_replace(line_name, '^\s+|\s+$', '', 'g'),
                                request_x, request_y
                   ORDER BY fetched_at DESC) AS rn
        FROM geocode_reply_parse
        WHERE status_code = 200
    ) t WHERE rn = 1
)
SELECT f.station_name, f.line_name,
       TRY_CAST(f.lat_text AS DOUBLE) AS latitude,
       TRY_CAST(f.lon_text AS DOUBLE) AS longitude,
       r.dong_code, r.dong_name,
       'kakao_coord2regioncode' AS source
FROM firsts f
JOIN replies r
  ON f.station_name = r.sn AND f.line_name = r.ln
 AND f.lon_text = r.request_x AND f.lat_text = r.request_y
WHERE coalesce(f.lat_text, '') <> '' AND coalesce(f.lon_text, '') <> ''
  AND r.outcome = 'ok'
