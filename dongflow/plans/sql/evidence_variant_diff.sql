-- needs: question_answer_evidence, labeled_evidence
WITH s AS (SELECT question_no, time_slot, dong_code, rank, dominant_time_slot FROM question_answer_evidence),
     p AS (SELECT question_no, time_slot, dong_code, rank, dominant_time_slot FROM labeled_evidence)
SELECT coalesce(s.question_no, p.question_no) AS question_no,
       coalesce(s.time_slot, p.time_slot) AS time_slot,
       coalesce(s.dong_code, p.dong_code) AS dong_code,
       s.rank AS sql_rank, p.rank AS python_rank,
       s.dominant_time_slot AS sql_dominant_time_slot,
       p.dominant_time_slot AS python_dominant_time_slot
FROM s FULL OUTER JOIN p
  ON s.question_no = p.question_no AND s.time_slot = p.time_slot AND s.dong_code = p.dong_code
WHERE s.rank IS DISTINCT FROM p.rank
   OR s.dominant_time_slot IS DISTINCT FROM p.dominant_time_slot
