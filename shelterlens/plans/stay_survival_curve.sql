-- Product-limit survival of stays per species, open stays censored at 2025-12-31, as plain SQL.
WITH v AS (
  SELECT s.label AS species, v.outcome_at IS NOT NULL AS closed,
         CASE WHEN v.outcome_at IS NOT NULL THEN date_diff('day', CAST(v.intake_at AS DATE), CAST(v.outcome_at AS DATE))
              ELSE date_diff('day', CAST(v.intake_at AS DATE), DATE '2025-12-31') END AS dur
  FROM visit v LEFT JOIN animal a ON a.animal_id = v.animal_id
  LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s ON s.code_id = a.species_id
  WHERE v.outcome_at IS NULL OR v.intake_at <= v.outcome_at
),
d AS (SELECT DISTINCT species, dur FROM v WHERE closed),
r AS (
  SELECT d.species, d.dur AS day,
         (SELECT count(*) FROM v WHERE v.species IS NOT DISTINCT FROM d.species AND v.dur >= d.dur) AS at_risk,
         (SELECT count(*) FROM v WHERE v.species IS NOT DISTINCT FROM d.species AND v.dur = d.dur AND v.closed) AS ended
  FROM d
)
SELECT species, CAST(day AS INTEGER) AS day, at_risk, ended,
       exp(sum(ln(1 - ended / at_risk)) OVER (PARTITION BY species ORDER BY day ROWS UNBOUNDED PRECEDING)) AS survival
FROM r
