-- Full outer match of surgeries and complications of the same animal, as plain SQL.
WITH s AS (SELECT exam_treatment_id, animal_id, status_at FROM exam_treatment WHERE treatment_id BETWEEN 201 AND 299),
c AS (
  SELECT e.exam_condition_id, e.animal_id, e.created_at FROM exam_condition e
  JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition') l ON l.code_id = e.condition_id
  WHERE l.label IN ('Incision complications', 'Surgical complication', 'Anesthetic complication', 'Anesthetic arrest',
                    'Dehiscence, dental', 'Ranula')
),
pairs AS (
  SELECT s.exam_treatment_id, c.exam_condition_id, s.animal_id FROM s JOIN c ON c.animal_id = s.animal_id
  WHERE date_diff('day', CAST(s.status_at AS DATE), CAST(c.created_at AS DATE)) BETWEEN -2 AND 30
)
SELECT exam_treatment_id, exam_condition_id, animal_id, 'both' AS matched FROM pairs
UNION ALL
SELECT exam_treatment_id, NULL, animal_id, 'surgery_only' FROM s
WHERE exam_treatment_id NOT IN (SELECT exam_treatment_id FROM pairs)
UNION ALL
SELECT NULL, exam_condition_id, animal_id, 'complication_only' FROM c
WHERE exam_condition_id NOT IN (SELECT exam_condition_id FROM pairs)
