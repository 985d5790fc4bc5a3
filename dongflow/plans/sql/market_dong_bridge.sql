-- needs: clean_market_area
SELECT DISTINCT market_code, market_name, dong_code, dong_name
FROM clean_market_area
