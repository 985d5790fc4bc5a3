-- needs: station_dong_mapping
SELECT DISTINCT trim(station_name) AS station_name, trim(line_name) AS line_name, dong_code,
       trim(dong_name) AS dong_name, trim(source) AS source
FROM station_dong_mapping
WHERE trim(station_name) IS NOT NULL AND trim(line_name) IS NOT NULL AND dong_code IS NOT NULL
