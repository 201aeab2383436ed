-- Monthly URI cases, written independently as plain SQL (one month per diagnosis).
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
conditions AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
pets AS (
  SELECT a.animal_id, a.name, s.label AS species, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a JOIN species s ON a.species_id = s.code_id
  WHERE s.label IN ('Cat', 'Dog') AND a.date_of_birth IS NOT NULL
),
dx AS (
  SELECT e.animal_id, c.label AS condition, e.created_at,
         CAST(date_trunc('month', e.created_at) AS DATE) AS report_month
  FROM exam_condition e JOIN conditions c ON e.condition_id = c.code_id
  WHERE c.label IN ('Kennel cough', 'URI, feline')
    AND e.created_at <= CAST(last_day(CAST(e.created_at AS DATE)) AS TIMESTAMP)
),
intakes AS (
  SELECT animal_id, intake_at,
         CASE lower(rtrim(intake_type)) WHEN 'stray' THEN 'Stray' WHEN 'ownersurrender' THEN 'OwnerSurrender'
              WHEN 'transferin' THEN 'TransferIn' WHEN '[return]' THEN '[Return]' END AS canon
  FROM visit WHERE lower(rtrim(intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
),
pairs AS (
  SELECT dx.*, i.intake_at, i.canon FROM dx JOIN intakes i ON dx.animal_id = i.animal_id
  WHERE date_diff('day', CAST(i.intake_at AS DATE), CAST(dx.created_at AS DATE)) BETWEEN 4 AND 365
)
SELECT p.report_month, p.animal_id, pets.name, pets.species, pets.dob AS date_of_birth, p.condition,
       arg_max(p.canon, lower(p.canon)) AS intake_type, max(p.intake_at) AS intake_at, min(p.created_at) AS exam_at,
       CASE WHEN floor((date_diff('day', DATE '1970-01-01', p.report_month) + 4) / 7)
                 - floor((date_diff('day', DATE '1970-01-01', pets.dob) + 4) / 7) >= 20 THEN 'Adult'
            WHEN pets.species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage
FROM pairs p JOIN pets ON p.animal_id = pets.animal_id
GROUP BY p.report_month, p.animal_id, pets.name, pets.species, pets.dob, p.condition
