-- Intakes per month and species, every month in range, zero filled, as plain SQL.
WITH v AS (
  SELECT CAST(date_trunc('month', v.intake_at) AS DATE) AS month, s.label AS species FROM visit v
  LEFT JOIN animal a ON a.animal_id = v.animal_id
  LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s ON s.code_id = a.species_id
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM v),
sp AS (SELECT DISTINCT species FROM v WHERE species IS NOT NULL)
SELECT m.month, sp.species, count(v.month) AS intakes
FROM months m CROSS JOIN sp LEFT JOIN v ON v.month = m.month AND v.species = sp.species
GROUP BY m.month, sp.species
