-- needs: labeled_evidence
SELECT * FROM labeled_evidence
WHERE question_no IN ('Q1', 'Q2', 'Q3', 'Q4', 'Q5') AND rank BETWEEN 1 AND 10
