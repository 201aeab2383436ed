-- Latest qualifying intake strictly before each treatment, as plain SQL.
SELECT t.exam_treatment_id, t.animal_id, t.status_at,
       arg_max(v.visit_id, (v.intake_at, -v.visit_id)) AS visit_id, max(v.intake_at) AS intake_at
FROM exam_treatment t
JOIN visit v ON v.animal_id = t.animal_id AND v.intake_at < t.status_at
WHERE lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
GROUP BY t.exam_treatment_id, t.animal_id, t.status_at
