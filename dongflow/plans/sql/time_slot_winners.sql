-- needs: labeled_evidence
SELECT * FROM labeled_evidence WHERE question_no = 'Q6' AND rank = 1
