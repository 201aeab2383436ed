-- Animals with a URI diagnosis 0 to 3 days after a qualifying intake, per month, as plain SQL.
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
conditions AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
pets AS (SELECT a.animal_id FROM animal a JOIN species s ON a.species_id = s.code_id WHERE s.label IN ('Cat', 'Dog'))
SELECT DISTINCT CAST(date_trunc('month', e.created_at) AS DATE) AS report_month, e.animal_id
FROM exam_condition e
JOIN conditions c ON e.condition_id = c.code_id
JOIN visit v ON v.animal_id = e.animal_id
WHERE c.label IN ('Kennel cough', 'URI, feline')
  AND e.animal_id IN (SELECT animal_id FROM pets)
  AND e.created_at <= CAST(last_day(CAST(e.created_at AS DATE)) AS TIMESTAMP)
  AND lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
  AND date_diff('day', CAST(v.intake_at AS DATE), CAST(e.created_at AS DATE)) BETWEEN 0 AND 3
