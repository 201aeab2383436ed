-- Parvovirus after intake with and without a vaccine on time, from all doses and diagnoses of each animal.
WITH labels AS (SELECT DISTINCT code_set, code_id, label FROM code_list),
v AS (
  SELECT v.visit_id, v.animal_id, l.label AS species, CAST(v.intake_at AS DATE) AS i, CAST(v.outcome_at AS DATE) AS o,
         CASE WHEN a.date_of_birth IS NULL THEN 'Unknown'  -- Sundays crossed since birth
              WHEN datediff('day', date_trunc('week', CAST(a.date_of_birth AS DATE) + 1), date_trunc('week', CAST(v.intake_at AS DATE) + 1)) >= 140 THEN 'Adult'
              WHEN l.label = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage
  FROM visit v JOIN animal a USING (animal_id) JOIN labels l ON l.code_set = 'species' AND l.code_id = a.species_id
  WHERE l.label IN ('Cat', 'Dog') AND lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
    AND (v.outcome_at IS NULL OR v.outcome_at >= v.intake_at)
),
vaccinated AS (
  SELECT DISTINCT v.visit_id
  FROM v JOIN exam_treatment e ON e.animal_id = v.animal_id AND CAST(e.status_at AS DATE) BETWEEN v.i AND least(v.i + 1, coalesce(v.o, v.i + 1))
       JOIN labels l ON l.code_set = 'treatment' AND l.code_id = e.treatment_id
  WHERE l.label = CASE v.species WHEN 'Cat' THEN 'FVRCP Vaccine' ELSE 'DHPP Vaccine' END
),
found AS (
  SELECT v.visit_id, min(CAST(e.created_at AS DATE) - v.i) AS gap
  FROM v JOIN exam_condition e ON e.animal_id = v.animal_id AND CAST(e.created_at AS DATE) - v.i BETWEEN 0 AND 365
       JOIN labels l ON l.code_set = 'condition' AND l.code_id = e.condition_id
  WHERE l.label IN ('Parvovirus, canine', 'Parvovirus, feline, suspected', 'Parvovirus, feline, confirmed',
                    'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed')
  GROUP BY v.visit_id
),
m AS (
  SELECT species, life_stage, date_trunc('month', i) AS month, count(d.visit_id) AS v, count(*) - count(d.visit_id) AS u,
         count(*) FILTER (WHERE d.visit_id IS NOT NULL AND f.gap IS NOT NULL) AS a, count(*) FILTER (WHERE d.visit_id IS NULL AND f.gap IS NOT NULL) AS b
  FROM v LEFT JOIN vaccinated d USING (visit_id) LEFT JOIN found f ON f.visit_id = v.visit_id
  WHERE f.gap IS NULL OR f.gap >= 4 GROUP BY ALL
)
SELECT species, life_stage, CAST(sum(v) AS BIGINT) AS vaccinated, CAST(sum(a) AS BIGINT) AS vaccinated_ill, CAST(sum(u) AS BIGINT) AS unvaccinated,
       CAST(sum(b) AS BIGINT) AS unvaccinated_ill, sum(a * u / (v + u)) / nullif(sum(b * v / (v + u)), 0) AS risk_ratio
FROM m GROUP BY species, life_stage
