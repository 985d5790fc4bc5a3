-- needs:
SELECT station_name, line_name, latitude, longitude
FROM (
    SELECT trim(station_name) AS station_name,
           trim(line_name) AS line_name,
           CASE WHEN regexp_matches(latitude, '[0-9]') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_matches(longitude, '[0-9]') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
           row_number() OVER (
               PARTITION BY trim(station_name), trim(line_name)
               ORDER BY coalesce(CASE WHEN regexp_full_match(trim(station_id), '[+-]?[0-9]{1,18}')
                                      THEN TRY_CAST(trim(station_id) AS BIGINT) END,
                                 9223372036854775807),
                        station_id
           ) AS rn
    FROM station_list
    WHERE trim(station_name) IS NOT NULL
) t
WHERE rn = 1
