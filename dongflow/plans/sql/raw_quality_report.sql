-- needs:
WITH cells AS (
    SELECT 'living_people' AS table_name, column_name, value
    FROM (SELECT base_date_id, hour_code, dong_code, total_living_population FROM living_people)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (base_date_id, hour_code, dong_code, total_living_population))
    UNION ALL
    SELECT 'subway_riders' AS table_name, column_name, value
    FROM (SELECT transport_date, line_name, station_name, boarding_type, passenger_type, count_before_06, count_06_07, count_07_08, count_08_09, count_09_10, count_10_11, count_11_12, count_12_13, count_13_14, count_14_15, count_15_16, count_16_17, count_17_18, count_18_19, count_19_20, count_20_21, count_21_22, count_22_23, count_23_24, count_after_24 FROM subway_riders)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (transport_date, line_name, station_name, boarding_type, passenger_type, count_before_06, count_06_07, count_07_08, count_08_09, count_09_10, count_10_11, count_11_12, count_12_13, count_13_14, count_14_15, count_15_16, count_16_17, count_17_18, count_18_19, count_19_20, count_20_21, count_21_22, count_22_23, count_23_24, count_after_24))
    UNION ALL
    SELECT 'station_list' AS table_name, column_name, value
    FROM (SELECT station_id, station_name, line_name, latitude, longitude FROM station_list)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (station_id, station_name, line_name, latitude, longitude))
    UNION ALL
    SELECT 'market_areas' AS table_name, column_name, value
    FROM (SELECT market_code, market_name, x_coord, y_coord, dong_code, dong_name, area_size FROM market_areas)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (market_code, market_name, x_coord, y_coord, dong_code, dong_name, area_size))
    UNION ALL
    SELECT 'market_sales' AS table_name, column_name, value
    FROM (SELECT quarter_code_raw, market_code, market_name, service_type, sales_amount_00_06, sales_amount_06_11, sales_amount_11_14, sales_amount_14_17, sales_amount_17_21, sales_amount_21_24, sales_count_00_06, sales_count_06_11, sales_count_11_14, sales_count_14_17, sales_count_17_21, sales_count_21_24 FROM market_sales)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (quarter_code_raw, market_code, market_name, service_type, sales_amount_00_06, sales_amount_06_11, sales_amount_11_14, sales_amount_14_17, sales_amount_17_21, sales_amount_21_24, sales_count_00_06, sales_count_06_11, sales_count_11_14, sales_count_14_17, sales_count_17_21, sales_count_21_24))
),
ruled AS (
    SELECT *,
           CASE WHEN column_name = 'base_date_id' THEN 'compact_date'
                WHEN column_name = 'transport_date' THEN 'iso_date'
                WHEN column_name LIKE 'count\_%' ESCAPE '\' OR column_name LIKE 'sales\_amount\_%' ESCAPE '\'
                     OR column_name LIKE 'sales\_count\_%' ESCAPE '\' THEN 'whole'
                WHEN column_name IN ('total_living_population', 'latitude', 'longitude', 'x_coord', 'y_coord', 'area_size') THEN 'decimal'
                ELSE 'text' END AS rule
    FROM cells
),
parsed AS (
    SELECT *,
           CASE rule
                WHEN 'compact_date' THEN regexp_full_match(value, '[0-9]{8}') AND try_strptime(value, '%Y%m%d') IS NOT NULL
                WHEN 'iso_date' THEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
                WHEN 'whole' THEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                                  AND TRY_CAST(trunc(TRY_CAST(trim(value) AS DECIMAL(38, 10))) AS BIGINT) IS NOT NULL
                WHEN 'decimal' THEN regexp_matches(value, '[0-9]') AND TRY_CAST(value AS DOUBLE) IS NOT NULL
                ELSE true END AS parses
    FROM ruled
)
SELECT table_name, column_name,
       count(*) AS rows,
       count_if(value IS NULL) AS nulls,
       count_if(value IS NOT NULL AND trim(value) = '') AS blanks,
       count_if(value IS NOT NULL AND trim(value) <> value) AS padded,
       count_if(value IS NOT NULL AND trim(value) <> '' AND NOT parses) AS unparsable
FROM parsed
GROUP BY table_name, column_name
