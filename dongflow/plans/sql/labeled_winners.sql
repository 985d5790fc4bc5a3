-- needs: labeled_evidence
SELECT dong_code, dong_name,
       CASE question_no WHEN 'Q1' THEN 'subway_inflow' WHEN 'Q2' THEN 'living_population'
            WHEN 'Q3' THEN 'stay_index' WHEN 'Q4' THEN 'consumption_index' ELSE 'conversion_score' END AS high_metric,
       top_service_types, dominant_time_slot, market_type, market_type_label
FROM labeled_evidence
WHERE question_no IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND rank = 1
