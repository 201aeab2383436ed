-- Core vaccines at intake, from all doses within each stay.
WITH labels AS (SELECT DISTINCT code_set, code_id, label FROM code_list),
pets AS (SELECT a.animal_id, l.label AS species FROM animal a JOIN labels l ON l.code_set = 'species' AND l.code_id = a.species_id WHERE l.label IN ('Cat', 'Dog')),
doses AS (
  SELECT e.animal_id, CAST(e.status_at AS DATE) AS d
  FROM exam_treatment e JOIN pets p USING (animal_id) JOIN labels l ON l.code_set = 'treatment' AND l.code_id = e.treatment_id
  WHERE l.label = CASE p.species WHEN 'Cat' THEN 'FVRCP Vaccine' ELSE 'DHPP Vaccine' END
),
firsts AS (
  SELECT v.visit_id, p.species, CAST(v.intake_at AS DATE) AS i, min(d.d) AS d
  FROM visit v JOIN pets p USING (animal_id)
       LEFT JOIN doses d ON d.animal_id = v.animal_id AND d.d >= CAST(v.intake_at AS DATE) AND (v.outcome_at IS NULL OR d.d <= CAST(v.outcome_at AS DATE))
  WHERE lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]') AND (v.outcome_at IS NULL OR v.outcome_at >= v.intake_at)
  GROUP BY ALL
)
SELECT CAST(date_trunc('month', i) AS DATE) AS month, species, count(*) AS intakes, count(*) FILTER (WHERE d - i <= 1) AS on_time,
       count(*) FILTER (WHERE d - i > 1) AS late, count(*) FILTER (WHERE d IS NULL) AS missed,
       100.0 * count(*) FILTER (WHERE d - i <= 1) / count(*) AS on_time_pct
FROM firsts GROUP BY ALL
