-- needs: clean_market_area
SELECT base_date, time_slot, dong_code, living_population
FROM (
    SELECT CASE WHEN regexp_full_match(base_date_id, '[0-9]{8}')
                THEN CAST(try_strptime(base_date_id, '%Y%m%d') AS DATE) END AS base_date,
           lpad(hour_code, 2, '0') AS time_slot,
           dong_code,
           CASE WHEN regexp_matches(total_living_population, '[0-9]')
                THEN TRY_CAST(total_living_population AS DOUBLE) END AS living_population
    FROM living_people
) t
WHERE base_date IS NOT NULL
  AND dong_code IS NOT NULL
  AND dong_code IN (SELECT dong_code FROM clean_market_area)
