-- Total, foster and shelter days of each closed stay, as plain SQL.
WITH stays AS (
  SELECT visit_id, animal_id, intake_at, outcome_at FROM visit
  WHERE outcome_at IS NOT NULL AND outcome_at >= intake_at
),
locs AS (SELECT DISTINCT l.animal_id, l.location_id, l.updated_at, c.label
         FROM location_history l
         LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'location') c ON c.code_id = l.location_id),
inside AS (
  SELECT s.visit_id, s.outcome_at, l.location_id, l.updated_at, l.label
  FROM stays s JOIN locs l ON l.animal_id = s.animal_id AND l.updated_at >= s.intake_at AND l.updated_at < s.outcome_at
),
spans AS (
  SELECT visit_id, label, updated_at AS s,
         coalesce(lead(updated_at) OVER (PARTITION BY visit_id ORDER BY updated_at, location_id), outcome_at) AS e
  FROM inside
),
foster AS (
  SELECT visit_id, sum(date_diff('day', CAST(s AS DATE), CAST(e AS DATE))) AS f FROM spans
  WHERE label = 'Fosters' GROUP BY visit_id
)
SELECT s.visit_id, s.animal_id, s.intake_at, s.outcome_at,
       CAST(date_diff('day', CAST(s.intake_at AS DATE), CAST(s.outcome_at AS DATE)) AS INTEGER) AS total_days,
       CAST(coalesce(f.f, 0) AS INTEGER) AS foster_days,
       CAST(date_diff('day', CAST(s.intake_at AS DATE), CAST(s.outcome_at AS DATE)) - coalesce(f.f, 0) AS INTEGER) AS shelter_days
FROM stays s LEFT JOIN foster f ON f.visit_id = s.visit_id
