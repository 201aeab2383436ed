-- One numbered event list per animal, as plain SQL.
WITH labels AS (SELECT DISTINCT code_set, code_id, label FROM code_list),
ev AS (
  SELECT animal_id, intake_at AS event_at, 'intake' AS kind, intake_type AS detail FROM visit
  UNION ALL SELECT animal_id, outcome_at, 'outcome', outcome_type FROM visit WHERE outcome_at IS NOT NULL
  UNION ALL SELECT e.animal_id, e.created_at, 'diagnosis', l.label
            FROM (SELECT DISTINCT * FROM exam_condition) e
            LEFT JOIN labels l ON l.code_set = 'condition' AND l.code_id = e.condition_id
  UNION ALL SELECT animal_id, status_at, 'treatment', medication FROM (SELECT DISTINCT * FROM exam_treatment)
  UNION ALL SELECT h.animal_id, h.updated_at, 'status', l.label
            FROM (SELECT DISTINCT * FROM status_history) h
            LEFT JOIN labels l ON l.code_set = 'stage' AND l.code_id = h.stage_id
  UNION ALL SELECT h.animal_id, h.updated_at, 'location', l.label
            FROM (SELECT DISTINCT * FROM location_history) h
            LEFT JOIN labels l ON l.code_set = 'location' AND l.code_id = h.location_id
  UNION ALL SELECT animal_id, created_at, 'euthanasia', NULL FROM (SELECT DISTINCT * FROM euthanasia)
  UNION ALL SELECT animal_id, release_date, 'adoption', NULL FROM (SELECT DISTINCT * FROM adoption)
            WHERE release_date IS NOT NULL
)
SELECT animal_id,
       row_number() OVER (PARTITION BY animal_id ORDER BY event_at,
         list_position(['intake', 'outcome', 'diagnosis', 'treatment', 'status', 'location', 'euthanasia', 'adoption'], kind),
         detail NULLS LAST) AS seq,
       event_at, kind, detail
FROM ev WHERE event_at IS NOT NULL
