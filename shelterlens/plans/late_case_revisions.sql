-- Monthly cases known in time and added later, as plain SQL.
WITH c AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
dx AS (
  SELECT e.animal_id, e.created_at, e.diagnosed_at,
         CASE WHEN c.label IN ('Diarrhea', 'Diarrhea, acute, nonspecific', 'Diarrhea and vomiting, acute, nonspecific') THEN 'diarrhea'
              WHEN c.label IN ('Kennel cough', 'URI, feline') THEN 'uri'
              WHEN c.label = 'Ringworm, confirmed' THEN 'ringworm'
              WHEN c.label IN ('Parvovirus, canine', 'Parvovirus, feline, suspected', 'Parvovirus, feline, confirmed',
                               'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed') THEN 'parvo' END AS disease
  FROM exam_condition e JOIN c ON c.code_id = e.condition_id
),
known AS (
  SELECT CAST(date_trunc('month', coalesce(diagnosed_at, created_at)) AS DATE) AS month, disease, animal_id, min(created_at) AS entered
  FROM dx WHERE disease IS NOT NULL GROUP BY ALL
)
SELECT month, disease, count(*) AS cases, count(*) FILTER (WHERE entered < month + INTERVAL 1 MONTH) AS known_at_month_end,
       count(*) FILTER (WHERE entered >= month + INTERVAL 1 MONTH) AS added_later, CAST(max(entered) AS DATE) AS final_on
FROM known GROUP BY month, disease
