-- Distinct animals per month and stage (exact), as plain SQL; exact below 1,000 per group.
SELECT CAST(date_trunc('month', h.updated_at) AS DATE) AS month, s.label AS stage, count(DISTINCT h.animal_id) AS animals
FROM status_history h
LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'stage') s ON s.code_id = h.stage_id
GROUP BY 1, 2
