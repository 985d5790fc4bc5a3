-- needs:
WITH long AS (
    SELECT substr(quarter_code_raw, 1, 4) || 'Q' || substr(quarter_code_raw, 5, 1) AS quarter_code,
           market_code,
           trim(market_name) AS market_name,
           trim(service_type) AS service_type,
           unnest(['00_06', '06_11', '11_14', '14_17', '17_21', '21_24']) AS time_slot,
           unnest([sales_amount_00_06, sales_amount_06_11, sales_amount_11_14,
                   sales_amount_14_17, sales_amount_17_21, sales_amount_21_24]) AS raw_amount,
           unnest([sales_count_00_06, sales_count_06_11, sales_count_11_14,
                   sales_count_14_17, sales_count_17_21, sales_count_21_24]) AS raw_count
    FROM market_sales
    WHERE quarter_code_raw IS NOT NULL AND market_code IS NOT NULL
)
SELECT quarter_code, market_code, market_name, service_type, time_slot,
       CASE WHEN regexp_full_match(trim(raw_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(trim(raw_amount) AS DECIMAL(38, 10))) AS BIGINT) END
           AS sales_amount,
       CASE WHEN regexp_full_match(trim(raw_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(trim(raw_count) AS DECIMAL(38, 10))) AS BIGINT) END
           AS sales_count
FROM long
