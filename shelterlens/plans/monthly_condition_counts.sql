-- Diagnoses per month and disease group, zero filled, as plain SQL.
WITH c AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
e AS (
  SELECT CAST(date_trunc('month', e.created_at) AS DATE) AS month,
         CASE WHEN c.label IN ('Diarrhea', 'Diarrhea, acute, nonspecific', 'Diarrhea and vomiting, acute, nonspecific') THEN 'diarrhea'
              WHEN c.label IN ('Kennel cough', 'URI, feline') THEN 'uri'
              WHEN c.label IN ('Parvovirus, canine', 'Parvovirus, feline, suspected', 'Parvovirus, feline, confirmed',
                               'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed') THEN 'parvo'
              WHEN c.label = 'Ringworm, confirmed' THEN 'ringworm' ELSE 'other' END AS g
  FROM exam_condition e LEFT JOIN c ON c.code_id = e.condition_id
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM e)
SELECT m.month,
       count(e.g) FILTER (WHERE e.g = 'diarrhea') AS diarrhea, count(e.g) FILTER (WHERE e.g = 'uri') AS uri,
       count(e.g) FILTER (WHERE e.g = 'parvo') AS parvo, count(e.g) FILTER (WHERE e.g = 'ringworm') AS ringworm,
       count(e.g) FILTER (WHERE e.g = 'other') AS other
FROM months m LEFT JOIN e ON e.month = m.month GROUP BY m.month
