-- Monthly intakes and outcomes by species and type, as plain SQL.
WITH v AS (
  SELECT v.*, s.label AS species FROM visit v
  LEFT JOIN animal a ON a.animal_id = v.animal_id
  LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s ON s.code_id = a.species_id
)
SELECT CAST(date_trunc('month', intake_at) AS DATE) AS month, species, 'in' AS direction,
       coalesce(trim(intake_type), 'Unknown') AS type, count(*) AS visits
FROM v GROUP BY 1, 2, 4
UNION ALL
SELECT CAST(date_trunc('month', outcome_at) AS DATE), species, 'out', outcome_type, count(*)
FROM v WHERE outcome_at IS NOT NULL GROUP BY 1, 2, 4
