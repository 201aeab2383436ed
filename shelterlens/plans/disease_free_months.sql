-- Runs of months without a new case of a disease in a species, as plain SQL.
WITH label AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
kind AS (SELECT DISTINCT code_id, label AS species FROM code_list WHERE code_set = 'species'),
dx AS (
  SELECT k.species, date_trunc('month', e.created_at)::DATE AS m,
         CASE WHEN l.label IN ('Diarrhea', 'Diarrhea, acute, nonspecific', 'Diarrhea and vomiting, acute, nonspecific') THEN 'diarrhea'
              WHEN l.label IN ('Kennel cough', 'URI, feline') THEN 'uri'
              WHEN l.label IN ('Parvovirus, canine', 'Parvovirus, feline, suspected', 'Parvovirus, feline, confirmed', 'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed') THEN 'parvo'
              WHEN l.label IN ('Ringworm, confirmed') THEN 'ringworm' END AS disease
  FROM exam_condition e JOIN animal a USING (animal_id) JOIN kind k ON k.code_id = a.species_id
  LEFT JOIN label l ON l.code_id = e.condition_id
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)), INTERVAL 1 MONTH))::DATE AS m
  FROM exam_condition
),
free AS (
  SELECT d.disease, s.species, months.m,
         year(months.m) * 12 + month(months.m) - row_number() OVER (PARTITION BY d.disease, s.species ORDER BY months.m) AS run
  FROM (VALUES ('diarrhea'), ('uri'), ('parvo'), ('ringworm')) d(disease), (SELECT DISTINCT species FROM dx WHERE species IS NOT NULL) s, months
  WHERE NOT EXISTS (SELECT 1 FROM dx WHERE dx.disease = d.disease AND dx.species = s.species AND dx.m = months.m)
)
SELECT disease, species, min(m) AS first_month, max(m) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM free GROUP BY disease, species, run
