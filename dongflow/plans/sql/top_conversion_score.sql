-- needs: dong_summary
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY round(avg_conversion_score, 9) DESC, dong_code) AS INTEGER) AS rank,
           dong_code, dong_name, avg_conversion_score, avg_subway_inflow, avg_living_population, avg_stay_index, avg_consumption_index
    FROM dong_summary
    WHERE avg_conversion_score IS NOT NULL
) t
WHERE rank <= 20
