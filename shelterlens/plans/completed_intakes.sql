-- Completed qualifying intakes per month (last day excluded), latest per animal, as plain SQL.
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
pets AS (
  SELECT a.animal_id, a.name, s.label AS species, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a JOIN species s ON a.species_id = s.code_id
  WHERE s.label IN ('Cat', 'Dog') AND a.date_of_birth IS NOT NULL
),
done AS (
  SELECT DISTINCT i.operation_record_id, i.status_at FROM intake_status i
  JOIN (SELECT DISTINCT code_id FROM code_list WHERE code_set = 'operation_status' AND label = 'Completed') c
    ON i.status_id = c.code_id
),
v AS (
  SELECT CAST(date_trunc('month', v.intake_at) AS DATE) AS report_month, v.*
  FROM visit v
  WHERE lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
    AND CAST(v.intake_at AS DATE) < last_day(CAST(v.intake_at AS DATE))
    AND EXISTS (SELECT 1 FROM done d WHERE d.operation_record_id = v.visit_id AND d.status_at = v.intake_at)
),
latest AS (
  SELECT report_month, animal_id, arg_max(intake_type, (intake_at, -visit_id)) AS intake_type, max(intake_at) AS intake_at
  FROM v GROUP BY report_month, animal_id
)
SELECT l.report_month, l.animal_id, p.name, p.species, p.dob AS date_of_birth, l.intake_type, l.intake_at,
       'Intake' AS stage, 'A' AS status, CAST(l.report_month AS TIMESTAMP) AS stage_at,
       CASE WHEN floor((date_diff('day', DATE '1970-01-01', l.report_month) + 4) / 7)
                 - floor((date_diff('day', DATE '1970-01-01', p.dob) + 4) / 7) >= 20 THEN 'Adult'
            WHEN p.species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage
FROM latest l JOIN pets p ON l.animal_id = p.animal_id
