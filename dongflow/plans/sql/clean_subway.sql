-- needs:
WITH kept AS (
    SELECT CAST(try_strptime(transport_date, '%Y-%m-%d') AS DATE) AS transport_date,
           trim(line_name) AS line_name,
           trim(station_name) AS station_name,
           trim(boarding_type) AS boarding_type,
           trim(passenger_type) AS passenger_type,
           count_before_06, count_06_07, count_07_08, count_08_09, count_09_10, count_10_11,
           count_11_12, count_12_13, count_13_14, count_14_15, count_15_16, count_16_17,
           count_17_18, count_18_19, count_19_20, count_20_21, count_21_22, count_22_23,
           count_23_24, count_after_24
    FROM subway_riders
    WHERE regexp_full_match(transport_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(transport_date, '%Y-%m-%d') IS NOT NULL
      AND trim(station_name) IS NOT NULL
      AND trim(boarding_type) = '하차'
),
long AS (
    SELECT transport_date, line_name, station_name, boarding_type, passenger_type,
           unnest(['00_06', '06', '07', '08', '09', '10', '11', '12', '13', '14', '15', '16',
                   '17', '18', '19', '20', '21', '22', '23', '24_after']) AS time_slot,
           unnest([count_before_06, count_06_07, count_07_08, count_08_09, count_09_10,
                   count_10_11, count_11_12, count_12_13, count_13_14, count_14_15,
                   count_15_16, count_16_17, count_17_18, count_18_19, count_19_20,
                   count_20_21, count_21_22, count_22_23, count_23_24, count_after_24]) AS raw_count
    FROM kept
)
SELECT transport_date, line_name, station_name, boarding_type, passenger_type, time_slot,
       CASE WHEN regexp_full_match(trim(raw_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(trim(raw_count) AS DECIMAL(38, 10))) AS BIGINT) END
           AS passenger_count
FROM long
