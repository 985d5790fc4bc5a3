-- needs:
WITH named AS (
    SELECT regexp_replace(station_name, '^\s+|\s+$', '', 'g') AS station_name,
           regexp_replace(line_name, '^\s+|\s+$', '', 'g') AS line_name,
           regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat_text,
           regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon_text,
           station_id
    FROM station_list
),
firsts AS (
    SELECT station_name, line_name,
           CASE WHEN regexp_matches(lat_text, '[0-9]') THEN TRY_CAST(lat_text AS DOUBLE) END AS latitude,
           CASE WHEN regexp_matches(lon_text, '[0-9]') THEN TRY_CAST(lon_text AS DOUBLE) END AS longitude
    FROM (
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
edges AS (
    SELECT dong_code, dong_name, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
    FROM (SELECT dong_code, dong_name, unnest(rings) AS ring FROM dong_shapes) r,
         range(1, CAST(len(ring) AS BIGINT)) AS g(i)
),
hits AS (
    SELECT f.station_name, f.line_name, f.latitude, f.longitude, e.dong_code, e.dong_name
    FROM firsts f JOIN edges e
      ON (e.y1 > f.latitude) <> (e.y2 > f.latitude)
     AND f.longitude < e.x1 + (f.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT station_name, line_name, latitude, longitude, dong_code, dong_name, 'shape' AS source
FROM (SELECT *, row_number() OVER (PARTITION BY station_name, line_name ORDER BY dong_code) AS rn FROM hits) t
WHERE rn = 1
