-- needs:
SELECT * FROM (
    SELECT 'living_people' AS table_name, coalesce(base_date_id, '') || '|' || coalesce(hour_code, '') || '|' || coalesce(dong_code, '') AS row_key,
           concat_ws('; ',
               CASE WHEN coalesce(try_strptime(CASE WHEN regexp_full_match(base_date_id, '[0-9]{8}') THEN base_date_id END, '%Y%m%d') IS NULL, true) THEN 'base_date_id' END,
               CASE WHEN dong_code IS NULL THEN 'dong_code' END,
               CASE WHEN total_living_population IS NOT NULL AND trim(total_living_population) <> '' AND NOT coalesce(regexp_matches(total_living_population, '[0-9]') AND isfinite(TRY_CAST(total_living_population AS DOUBLE)), false) THEN 'total_living_population' END) AS problem_columns,
           CASE WHEN coalesce(try_strptime(CASE WHEN regexp_full_match(base_date_id, '[0-9]{8}') THEN base_date_id END, '%Y%m%d') IS NULL, true) OR dong_code IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM living_people
    UNION ALL
    SELECT 'subway_riders' AS table_name, coalesce(transport_date, '') || '|' || coalesce(line_name, '') || '|' || coalesce(station_name, '') || '|' || coalesce(boarding_type, '') || '|' || coalesce(passenger_type, '') AS row_key,
           concat_ws('; ',
               CASE WHEN count_06_07 IS NOT NULL AND trim(count_06_07) <> '' AND NOT regexp_full_match(trim(count_06_07), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_06_07' END,
               CASE WHEN count_07_08 IS NOT NULL AND trim(count_07_08) <> '' AND NOT regexp_full_match(trim(count_07_08), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_07_08' END,
               CASE WHEN count_08_09 IS NOT NULL AND trim(count_08_09) <> '' AND NOT regexp_full_match(trim(count_08_09), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_08_09' END,
               CASE WHEN count_09_10 IS NOT NULL AND trim(count_09_10) <> '' AND NOT regexp_full_match(trim(count_09_10), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_09_10' END,
               CASE WHEN count_10_11 IS NOT NULL AND trim(count_10_11) <> '' AND NOT regexp_full_match(trim(count_10_11), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_10_11' END,
               CASE WHEN count_11_12 IS NOT NULL AND trim(count_11_12) <> '' AND NOT regexp_full_match(trim(count_11_12), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_11_12' END,
               CASE WHEN count_12_13 IS NOT NULL AND trim(count_12_13) <> '' AND NOT regexp_full_match(trim(count_12_13), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_12_13' END,
               CASE WHEN count_13_14 IS NOT NULL AND trim(count_13_14) <> '' AND NOT regexp_full_match(trim(count_13_14), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_13_14' END,
               CASE WHEN count_14_15 IS NOT NULL AND trim(count_14_15) <> '' AND NOT regexp_full_match(trim(count_14_15), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_14_15' END,
               CASE WHEN count_15_16 IS NOT NULL AND trim(count_15_16) <> '' AND NOT regexp_full_match(trim(count_15_16), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_15_16' END,
               CASE WHEN count_16_17 IS NOT NULL AND trim(count_16_17) <> '' AND NOT regexp_full_match(trim(count_16_17), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_16_17' END,
               CASE WHEN count_17_18 IS NOT NULL AND trim(count_17_18) <> '' AND NOT regexp_full_match(trim(count_17_18), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_17_18' END,
               CASE WHEN count_18_19 IS NOT NULL AND trim(count_18_19) <> '' AND NOT regexp_full_match(trim(count_18_19), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_18_19' END,
               CASE WHEN count_19_20 IS NOT NULL AND trim(count_19_20) <> '' AND NOT regexp_full_match(trim(count_19_20), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_19_20' END,
               CASE WHEN count_20_21 IS NOT NULL AND trim(count_20_21) <> '' AND NOT regexp_full_match(trim(count_20_21), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_20_21' END,
               CASE WHEN count_21_22 IS NOT NULL AND trim(count_21_22) <> '' AND NOT regexp_full_match(trim(count_21_22), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_21_22' END,
               CASE WHEN count_22_23 IS NOT NULL AND trim(count_22_23) <> '' AND NOT regexp_full_match(trim(count_22_23), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_22_23' END,
               CASE WHEN count_23_24 IS NOT NULL AND trim(count_23_24) <> '' AND NOT regexp_full_match(trim(count_23_24), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_23_24' END,
               CASE WHEN count_after_24 IS NOT NULL AND trim(count_after_24) <> '' AND NOT regexp_full_match(trim(count_after_24), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_after_24' END,
               CASE WHEN count_before_06 IS NOT NULL AND trim(count_before_06) <> '' AND NOT regexp_full_match(trim(count_before_06), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'count_before_06' END,
               CASE WHEN station_name IS NULL THEN 'station_name' END,
               CASE WHEN coalesce(try_strptime(CASE WHEN regexp_full_match(transport_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN transport_date END, '%Y-%m-%d') IS NULL, true) THEN 'transport_date' END) AS problem_columns,
           CASE WHEN coalesce(try_strptime(CASE WHEN regexp_full_match(transport_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN transport_date END, '%Y-%m-%d') IS NULL, true) OR station_name IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM subway_riders WHERE trim(boarding_type) = '하차'
    UNION ALL
    SELECT 'market_sales' AS table_name, coalesce(quarter_code_raw, '') || '|' || coalesce(market_code, '') || '|' || coalesce(service_code, '') AS row_key,
           concat_ws('; ',
               CASE WHEN market_code IS NULL THEN 'market_code' END,
               CASE WHEN quarter_code_raw IS NULL THEN 'quarter_code_raw' END,
               CASE WHEN sales_amount_00_06 IS NOT NULL AND trim(sales_amount_00_06) <> '' AND NOT regexp_full_match(trim(sales_amount_00_06), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_00_06' END,
               CASE WHEN sales_amount_06_11 IS NOT NULL AND trim(sales_amount_06_11) <> '' AND NOT regexp_full_match(trim(sales_amount_06_11), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_06_11' END,
               CASE WHEN sales_amount_11_14 IS NOT NULL AND trim(sales_amount_11_14) <> '' AND NOT regexp_full_match(trim(sales_amount_11_14), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_11_14' END,
               CASE WHEN sales_amount_14_17 IS NOT NULL AND trim(sales_amount_14_17) <> '' AND NOT regexp_full_match(trim(sales_amount_14_17), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_14_17' END,
               CASE WHEN sales_amount_17_21 IS NOT NULL AND trim(sales_amount_17_21) <> '' AND NOT regexp_full_match(trim(sales_amount_17_21), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_17_21' END,
               CASE WHEN sales_amount_21_24 IS NOT NULL AND trim(sales_amount_21_24) <> '' AND NOT regexp_full_match(trim(sales_amount_21_24), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_amount_21_24' END,
               CASE WHEN sales_count_00_06 IS NOT NULL AND trim(sales_count_00_06) <> '' AND NOT regexp_full_match(trim(sales_count_00_06), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_00_06' END,
               CASE WHEN sales_count_06_11 IS NOT NULL AND trim(sales_count_06_11) <> '' AND NOT regexp_full_match(trim(sales_count_06_11), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_06_11' END,
               CASE WHEN sales_count_11_14 IS NOT NULL AND trim(sales_count_11_14) <> '' AND NOT regexp_full_match(trim(sales_count_11_14), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_11_14' END,
               CASE WHEN sales_count_14_17 IS NOT NULL AND trim(sales_count_14_17) <> '' AND NOT regexp_full_match(trim(sales_count_14_17), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_14_17' END,
               CASE WHEN sales_count_17_21 IS NOT NULL AND trim(sales_count_17_21) <> '' AND NOT regexp_full_match(trim(sales_count_17_21), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_17_21' END,
               CASE WHEN sales_count_21_24 IS NOT NULL AND trim(sales_count_21_24) <> '' AND NOT regexp_full_match(trim(sales_count_21_24), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'sales_count_21_24' END) AS problem_columns,
           CASE WHEN quarter_code_raw IS NULL OR market_code IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM market_sales
    UNION ALL
    SELECT 'market_areas' AS table_name, coalesce(market_code, '') AS row_key,
           concat_ws('; ',
               CASE WHEN area_size IS NOT NULL AND trim(area_size) <> '' AND NOT coalesce(regexp_matches(area_size, '[0-9]') AND isfinite(TRY_CAST(area_size AS DOUBLE)), false) THEN 'area_size' END,
               CASE WHEN dong_code IS NULL THEN 'dong_code' END,
               CASE WHEN market_code IS NULL THEN 'market_code' END,
               CASE WHEN x_coord IS NOT NULL AND trim(x_coord) <> '' AND NOT coalesce(regexp_matches(x_coord, '[0-9]') AND isfinite(TRY_CAST(x_coord AS DOUBLE)), false) THEN 'x_coord' END,
               CASE WHEN y_coord IS NOT NULL AND trim(y_coord) <> '' AND NOT coalesce(regexp_matches(y_coord, '[0-9]') AND isfinite(TRY_CAST(y_coord AS DOUBLE)), false) THEN 'y_coord' END) AS problem_columns,
           CASE WHEN market_code IS NULL OR dong_code IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM market_areas
    UNION ALL
    SELECT 'station_list' AS table_name, coalesce(station_name, '') || '|' || coalesce(line_name, '') AS row_key,
           concat_ws('; ',
               CASE WHEN latitude IS NOT NULL AND trim(latitude) <> '' AND NOT coalesce(regexp_matches(latitude, '[0-9]') AND isfinite(TRY_CAST(latitude AS DOUBLE)), false) THEN 'latitude' END,
               CASE WHEN longitude IS NOT NULL AND trim(longitude) <> '' AND NOT coalesce(regexp_matches(longitude, '[0-9]') AND isfinite(TRY_CAST(longitude AS DOUBLE)), false) THEN 'longitude' END,
               CASE WHEN station_name IS NULL THEN 'station_name' END) AS problem_columns,
           CASE WHEN station_name IS NULL THEN 'dropped' ELSE 'kept' END AS outcome
    FROM station_list
) checked
WHERE problem_columns <> ''
