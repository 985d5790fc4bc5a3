-- needs: labeled_evidence
WITH bars AS (
    SELECT question_no, dong_name AS category, dong_name, metric_value AS value, -rank AS first, '' AS next
    FROM labeled_evidence WHERE question_no IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND rank BETWEEN 1 AND 10
    UNION ALL
    SELECT question_no, time_slot, dong_name, metric_value, 0, time_slot FROM labeled_evidence WHERE question_no = 'Q6' AND rank = 1
    UNION ALL
    SELECT question_no, market_type_label, NULL, count(*),
           list_position(['야간형', '종합형', '소비전환형', '유입형', '체류형', '일반형'], market_type_label), ''
    FROM labeled_evidence WHERE question_no = 'Q7' GROUP BY question_no, market_type_label
)
SELECT question_no, CAST(row_number() OVER (PARTITION BY question_no ORDER BY first, next) AS INTEGER) AS position,
       category, dong_name, CAST(value AS DOUBLE) AS value
FROM bars
