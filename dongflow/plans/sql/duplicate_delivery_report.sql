-- needs:
WITH lp AS (SELECT *, count(*) AS c FROM living_people GROUP BY ALL),
     sr AS (SELECT *, count(*) AS c FROM subway_riders GROUP BY ALL),
     ms AS (SELECT *, count(*) AS c FROM market_sales GROUP BY ALL),
     ma AS (SELECT *, count(*) AS c FROM market_areas GROUP BY ALL),
     sl AS (SELECT *, count(*) AS c FROM station_list GROUP BY ALL)
SELECT 'living_people' AS table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT 1 FROM lp GROUP BY base_date_id, hour_code, dong_code HAVING count(*) >= 2)) AS key_conflicts
FROM lp
UNION ALL
SELECT 'subway_riders', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT),
       (SELECT count(*) FROM (SELECT 1 FROM sr GROUP BY transport_date, trim(line_name), trim(station_name),
                                     trim(boarding_type), trim(passenger_type) HAVING count(*) >= 2))
FROM sr
UNION ALL
SELECT 'market_sales', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT),
       (SELECT count(*) FROM (SELECT 1 FROM ms GROUP BY quarter_code_raw, market_code, service_code HAVING count(*) >= 2))
FROM ms
UNION ALL
SELECT 'market_areas', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT),
       (SELECT count(*) FROM (SELECT 1 FROM ma GROUP BY market_code HAVING count(*) >= 2))
FROM ma
UNION ALL
SELECT 'station_list', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c) - count(*) AS BIGINT),
       (SELECT count(*) FROM (SELECT 1 FROM sl GROUP BY trim(station_name), trim(line_name) HAVING count(*) >= 2))
FROM sl
