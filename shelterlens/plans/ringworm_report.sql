-- The ringworm report's year-to-date chart for the last complete month, as plain SQL.
WITH latest_event AS (SELECT max(outcome_at) AS "at" FROM visit UNION ALL SELECT max(status_at) AS "at" FROM intake_status UNION ALL SELECT max(updated_at) AS "at" FROM status_history UNION ALL SELECT max(updated_at) AS "at" FROM location_history UNION ALL SELECT max(created_at) AS "at" FROM exam_condition UNION ALL SELECT max(created_at) AS "at" FROM exam_treatment UNION ALL SELECT max(created_at) AS "at" FROM euthanasia),
cases AS (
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
  WHERE c.label IN ('Ringworm, confirmed')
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
  WHERE date_diff('day', CAST(i.intake_at AS DATE), CAST(dx.created_at AS DATE)) BETWEEN 8 AND 365
)
SELECT p.report_month, p.animal_id, pets.name, pets.species, pets.dob AS date_of_birth, p.condition,
       arg_max(p.canon, lower(p.canon)) AS intake_type, max(p.intake_at) AS intake_at, min(p.created_at) AS exam_at,
       CASE WHEN floor((date_diff('day', DATE '1970-01-01', p.report_month) + 4) / 7)
                 - floor((date_diff('day', DATE '1970-01-01', pets.dob) + 4) / 7) >= 20 THEN 'Adult'
            WHEN pets.species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage
FROM pairs p JOIN pets ON p.animal_id = pets.animal_id
GROUP BY p.report_month, p.animal_id, pets.name, pets.species, pets.dob, p.condition
),
census AS (
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
stages AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'stage'),
pets AS (
  SELECT a.animal_id, a.name, s.label AS species, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a JOIN species s ON a.species_id = s.code_id
  WHERE s.label IN ('Cat', 'Dog') AND a.date_of_birth IS NOT NULL
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m
  FROM status_history
),
eligible AS (
  SELECT mo.m, h.animal_id, h.status, h.updated_at, st.label AS stage
  FROM months mo
  JOIN status_history h ON h.updated_at > mo.m - INTERVAL 1 YEAR AND h.updated_at <= mo.m
  JOIN stages st ON h.stage_id = st.code_id
  LEFT JOIN visit v ON v.visit_id = h.operation_primary_id
  WHERE st.label IN ('Released', 'Pre-Euthanasia', 'Foster Program', 'Evaluate', 'Stray Holding - Feline',
                     'Stray Holding - Canine', 'Pre-Intake', 'Surgery Needed', 'Pending Behavior Assessment',
                     'Bite Quarantine', 'Medical Observation', 'Foster Needed', 'Medical Treatment',
                     'Behavior Observation')
    AND (h.operation_primary_id IS NULL
         OR (v.visit_id IS NOT NULL AND v.intake_at >= mo.m - INTERVAL 1 YEAR
             AND (v.intake_type IS NULL
                  OR lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]'))))
),
latest AS (SELECT m, animal_id, max(updated_at) AS u FROM eligible GROUP BY m, animal_id),
state AS (
  SELECT e.m, e.animal_id, e.updated_at, min(e.stage) FILTER (WHERE e.status = 'A') AS stage,
         bool_or(e.status = 'A') AS active
  FROM eligible e JOIN latest l ON e.m = l.m AND e.animal_id = l.animal_id AND e.updated_at = l.u
  GROUP BY e.m, e.animal_id, e.updated_at
),
prior AS (
  SELECT mo.m, v.animal_id, max(v.intake_at) AS intake_at
  FROM months mo JOIN visit v ON v.intake_at < mo.m GROUP BY mo.m, v.animal_id
)
SELECT s.m AS report_month, s.animal_id, p.name, p.species, p.dob AS date_of_birth, s.stage,
       s.updated_at AS stage_at, pr.intake_at,
       CASE WHEN floor((date_diff('day', DATE '1970-01-01', s.m) + 4) / 7)
                 - floor((date_diff('day', DATE '1970-01-01', p.dob) + 4) / 7) >= 20 THEN 'Adult'
            WHEN p.species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage
FROM state s JOIN pets p ON s.animal_id = p.animal_id JOIN prior pr ON pr.m = s.m AND pr.animal_id = s.animal_id
WHERE s.active
),
intakes AS (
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
),
onset AS (
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
conditions AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
pets AS (SELECT a.animal_id FROM animal a JOIN species s ON a.species_id = s.code_id WHERE s.label IN ('Cat', 'Dog'))
SELECT DISTINCT CAST(date_trunc('month', e.created_at) AS DATE) AS report_month, e.animal_id
FROM exam_condition e
JOIN conditions c ON e.condition_id = c.code_id
JOIN visit v ON v.animal_id = e.animal_id
WHERE c.label IN ('Ringworm, confirmed')
  AND e.animal_id IN (SELECT animal_id FROM pets)
  AND e.created_at <= CAST(last_day(CAST(e.created_at AS DATE)) AS TIMESTAMP)
  AND lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
  AND date_diff('day', CAST(v.intake_at AS DATE), CAST(e.created_at AS DATE)) BETWEEN 0 AND 7
),
params AS (SELECT CAST(date_trunc('month', greatest(CAST(max(intake_at) AS DATE), (SELECT CAST(max("at") AS DATE) FROM latest_event))) - INTERVAL 1 MONTH AS DATE) AS m, CAST(date_trunc('year', CAST(date_trunc('month', greatest(CAST(max(intake_at) AS DATE), (SELECT CAST(max("at") AS DATE) FROM latest_event))) - INTERVAL 1 MONTH AS DATE)) AS DATE) AS y0 FROM visit),
at_risk AS (
  SELECT report_month, animal_id, species, life_stage FROM census
  UNION ALL
  SELECT i.report_month, i.animal_id, i.species, i.life_stage FROM intakes i
  WHERE NOT EXISTS (SELECT 1 FROM onset o WHERE o.report_month = i.report_month AND o.animal_id = i.animal_id)
),
all_rows AS (
  SELECT report_month, animal_id, species, life_stage, 'Infected' AS outcome, intake_type, 1 AS weight FROM cases
  UNION ALL
  SELECT report_month, animal_id, species, life_stage, 'Healthy', 'Denominator', 1 FROM at_risk
),
rows AS (SELECT r.* FROM all_rows r, params WHERE r.report_month BETWEEN params.y0 AND params.m),
months AS (
  SELECT CAST(unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH)) AS DATE) AS report_month
  FROM rows
),
pairs AS (SELECT * FROM (VALUES ('Dog', 'Adult'), ('Dog', 'Puppy'), ('Cat', 'Adult'), ('Cat', 'Kitten')) p(species, life_stage))
SELECT * FROM rows
UNION ALL
SELECT m.report_month, NULL, p.species, p.life_stage, 'Infected', NULL, 0 FROM months m CROSS JOIN pairs p
