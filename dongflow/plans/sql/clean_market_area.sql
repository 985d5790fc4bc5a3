-- needs:
SELECT market_code,
       trim(market_name) AS market_name,
       dong_code,
       trim(dong_name) AS dong_name,
       CASE WHEN regexp_matches(area_size, '[0-9]') THEN TRY_CAST(area_size AS DOUBLE) END AS area_size,
       CASE WHEN regexp_matches(x_coord, '[0-9]') THEN TRY_CAST(x_coord AS DOUBLE) END AS x_coord,
       CASE WHEN regexp_matches(y_coord, '[0-9]') THEN TRY_CAST(y_coord AS DOUBLE) END AS y_coord
FROM market_areas
WHERE market_code IS NOT NULL AND dong_code IS NOT NULL
