-- Per shelter table: rows read, kept, set aside by key and reference checks, and exact repeats.
SELECT 'animal' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (FALSE)) AS rows_kept,
       count(*) FILTER (WHERE FALSE) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM animal)) AS exact_repeats
FROM animal x
UNION ALL
SELECT 'visit' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR coalesce(x.outcome_at < x.intake_at, FALSE))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR coalesce(x.outcome_at < x.intake_at, FALSE)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit)) AS exact_repeats
FROM visit x
UNION ALL
SELECT 'intake_status' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM visit v WHERE v.visit_id = x.operation_record_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM visit v WHERE v.visit_id = x.operation_record_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_status)) AS exact_repeats
FROM intake_status x
UNION ALL
SELECT 'status_history' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM status_history)) AS exact_repeats
FROM status_history x
UNION ALL
SELECT 'location_history' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM location_history)) AS exact_repeats
FROM location_history x
UNION ALL
SELECT 'exam_condition' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR NOT EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'condition' AND c.code_id = x.condition_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR NOT EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'condition' AND c.code_id = x.condition_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_condition)) AS exact_repeats
FROM exam_condition x
UNION ALL
SELECT 'exam_treatment' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR NOT EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'treatment' AND c.code_id = x.treatment_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id) OR NOT EXISTS (SELECT 1 FROM code_list c WHERE c.code_set = 'treatment' AND c.code_id = x.treatment_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_treatment)) AS exact_repeats
FROM exam_treatment x
UNION ALL
SELECT 'euthanasia' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM euthanasia)) AS exact_repeats
FROM euthanasia x
UNION ALL
SELECT 'adoption' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id))) AS rows_kept,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM animal a WHERE a.animal_id = x.animal_id)) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adoption)) AS exact_repeats
FROM adoption x
UNION ALL
SELECT 'code_list' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (FALSE)) AS rows_kept,
       count(*) FILTER (WHERE FALSE) AS rows_quarantined,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM code_list)) AS exact_repeats
FROM code_list x
