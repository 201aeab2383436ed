-- Surgeries sharing an animal, exam and day with other surgeries, as plain SQL.
WITH s AS (
  SELECT t.exam_treatment_id, t.animal_id, t.exam_id, CAST(t.status_at AS DATE) AS surgery_date
  FROM exam_treatment t
  WHERE trim(t.medication) IN (SELECT label FROM code_list WHERE code_set = 'treatment' AND code_id BETWEEN 201 AND 299)
),
c AS (SELECT animal_id, exam_id, surgery_date, count(*) AS n FROM s GROUP BY ALL)
SELECT s.exam_treatment_id, s.animal_id, s.exam_id, s.surgery_date, CAST(c.n AS INTEGER) AS num_procedures
FROM s JOIN c USING (animal_id, exam_id, surgery_date) WHERE c.n > 1
