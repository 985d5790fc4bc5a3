-- needs: station_dong_bridge
WITH cells AS (
    UNPIVOT (
        SELECT row_number() OVER () AS line, CAST(strptime(transport_date, '%Y-%m-%d') AS DATE) AS day, trim(station_name) AS station_name,
               trim(line_name) AS line_name, trim(boarding_type) AS side, COLUMNS('^count_')
        FROM subway_riders
        WHERE regexp_full_match(transport_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transport_date, '%Y-%m-%d') IS NOT NULL
          AND station_name IS NOT NULL AND trim(boarding_type) IN ('하차', '승차')
    ) ON COLUMNS('^count_') INTO NAME cell VALUE raw
),
present AS (
    SELECT DISTINCT CAST(try_strptime(s.transport_date, '%Y-%m-%d') AS DATE) AS day, b.dong_code
    FROM subway_riders s JOIN station_dong_bridge b ON trim(s.station_name) = b.station_name AND trim(s.line_name) = b.line_name
    WHERE regexp_full_match(transport_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(transport_date, '%Y-%m-%d') IS NOT NULL
      AND trim(boarding_type) IN ('하차', '승차')
),
slots AS (
    SELECT unnest(['00_06', '06', '07', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20', '21', '22', '23', '24_after']) AS time_slot
),
sums AS (
    SELECT day, dong_code,
           CASE cell WHEN 'count_before_06' THEN '00_06' WHEN 'count_after_24' THEN '24_after' ELSE substr(cell, 7, 2) END AS time_slot,
           sum(value) FILTER (side = '하차') AS arrivals, sum(value) FILTER (side = '승차') AS departures
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(raw) AS DECIMAL(38, 10))) AS BIGINT) END AS value FROM cells) c
    JOIN station_dong_bridge b ON c.station_name = b.station_name AND c.line_name = b.line_name
    GROUP BY ALL
),
daily AS (
    SELECT p.day, p.dong_code, t.time_slot, coalesce(s.arrivals, 0) AS arrivals, coalesce(s.departures, 0) AS departures,
           sum(coalesce(s.arrivals, 0) - coalesce(s.departures, 0)) OVER (PARTITION BY p.day, p.dong_code ORDER BY t.time_slot) AS balance
    FROM present p CROSS JOIN slots t
    LEFT JOIN sums s ON s.day = p.day AND s.dong_code = p.dong_code AND s.time_slot = t.time_slot
)
SELECT year(day) || 'Q' || quarter(day) AS quarter_code, dong_code, time_slot, count(*) AS days,
       avg(arrivals) AS arrivals, avg(departures) AS departures, avg(balance) AS balance
FROM daily GROUP BY ALL
