-- Kitten deaths per month, written independently as plain SQL.
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
kittens AS (
  SELECT a.animal_id, a.name, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a JOIN species s ON a.species_id = s.code_id
  WHERE s.label = 'Cat' AND a.date_of_birth IS NOT NULL
),
kv AS (
  SELECT v.*, k.name, k.dob FROM visit v JOIN kittens k ON v.animal_id = k.animal_id
  WHERE lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
),
a AS (
  SELECT CAST(date_trunc('month', outcome_at) AS DATE) AS m, animal_id, name, intake_type, dob, intake_at,
         CASE WHEN outcome_type = 'PreEuthanasia' THEN 'Euthanised' ELSE 'Died' END AS outcome, outcome_at AS died_at
  FROM kv
  WHERE outcome_type IN ('Died', 'PreEuthanasia') AND outcome_at IS NOT NULL
    AND intake_at >= CAST(last_day(CAST(outcome_at AS DATE)) - INTERVAL 5 MONTH AS TIMESTAMP)
    AND intake_at <= CAST(last_day(CAST(outcome_at AS DATE)) AS TIMESTAMP)
),
e AS (SELECT DISTINCT animal_id, created_at FROM euthanasia WHERE created_at IS NOT NULL),
b AS (
  SELECT CAST(date_trunc('month', e.created_at) AS DATE) AS m, kv.animal_id, kv.name, kv.intake_type, kv.dob,
         kv.intake_at, 'Euthanised' AS outcome, e.created_at AS died_at
  FROM e JOIN kv ON kv.animal_id = e.animal_id
  WHERE kv.intake_at >= TIMESTAMP '2017-01-01'
    AND NOT EXISTS (
      SELECT 1 FROM kv k2
      WHERE k2.animal_id = e.animal_id AND k2.outcome_type IN ('Died', 'PreEuthanasia')
        AND k2.intake_at >= CAST(last_day(CAST(e.created_at AS DATE)) - INTERVAL 5 MONTH AS TIMESTAMP)
        AND k2.intake_at <= CAST(last_day(CAST(e.created_at AS DATE)) AS TIMESTAMP))
),
u AS (
  SELECT *, floor((date_diff('day', DATE '1970-01-01', CAST(died_at AS DATE)) + 4) / 7)
            - floor((date_diff('day', DATE '1970-01-01', dob) + 4) / 7) AS weeks
  FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
)
SELECT DISTINCT m AS report_month, animal_id, name, intake_type, dob AS date_of_birth, intake_at, outcome, died_at,
       CASE WHEN weeks BETWEEN 0 AND 2 THEN '0-2 wks' WHEN weeks BETWEEN 3 AND 6 THEN '3-6 wks'
            WHEN weeks BETWEEN 7 AND 12 THEN '7-12 wks' WHEN weeks BETWEEN 13 AND 20 THEN '13-20 wks' END AS age_band
FROM u WHERE weeks <= 20
