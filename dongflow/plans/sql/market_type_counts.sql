-- needs: labeled_evidence
SELECT market_type, market_type_label, count(*) AS dong_count
FROM labeled_evidence
WHERE question_no = 'Q7'
GROUP BY market_type, market_type_label
