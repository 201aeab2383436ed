-- Opening census per month start, evaluated month by month as plain SQL.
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
