-- Surgeries per surgeon and year and the share followed by a complication within 14 days, as plain SQL.
WITH s AS (SELECT DISTINCT * FROM exam_treatment WHERE treatment_id BETWEEN 201 AND 299 AND performed_by IS NOT NULL),
c AS (
  SELECT e.animal_id, e.created_at FROM exam_condition e
  JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition') l ON l.code_id = e.condition_id
  WHERE l.label IN ('Incision complications', 'Surgical complication', 'Anesthetic complication', 'Anesthetic arrest',
                    'Dehiscence, dental', 'Ranula')
),
flag AS (
  SELECT s.*, EXISTS (SELECT 1 FROM c WHERE c.animal_id = s.animal_id
                        AND date_diff('day', CAST(s.status_at AS DATE), CAST(c.created_at AS DATE)) BETWEEN 0 AND 14) AS hit
  FROM s
),
staff AS (SELECT DISTINCT code_id, label, label2 FROM code_list WHERE code_set = 'staff')
SELECT f.performed_by, st.label || ' ' || st.label2 AS surgeon_name, CAST(year(f.status_at) AS INTEGER) AS year,
       count(*) AS surgeries, count(*) FILTER (WHERE hit) AS complicated,
       100.0 * count(*) FILTER (WHERE hit) / count(*) AS complication_pct
FROM flag f LEFT JOIN staff st ON st.code_id = f.performed_by
GROUP BY f.performed_by, st.label, st.label2, year(f.status_at)
