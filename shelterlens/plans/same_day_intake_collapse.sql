-- First visit per animal and intake day, with the number of other visits that day, as plain SQL.
SELECT arg_min(visit_id, (intake_at, visit_id)) AS visit_id, animal_id, CAST(intake_at AS DATE) AS intake_date,
       min(intake_at) AS intake_at, CAST(count(*) - 1 AS INTEGER) AS dropped_visits
FROM visit GROUP BY animal_id, CAST(intake_at AS DATE)
