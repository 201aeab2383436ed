-- The statistics return, every month counted from the visits themselves.
WITH v AS (
  SELECT s.label AS species, v.intake_at, v.outcome_at, v.outcome_type
  FROM visit v JOIN animal a USING (animal_id)
       JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s ON s.code_id = a.species_id
  WHERE lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')
    AND (v.outcome_at IS NULL OR v.outcome_at >= v.intake_at) AND s.label IS NOT NULL
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(intake_at)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM v
),
counted AS (
  SELECT m.month, s.species,
         count(*) FILTER (WHERE intake_at < m.month AND (outcome_at IS NULL OR outcome_at >= m.month)) AS opening,
         count(*) FILTER (WHERE date_trunc('month', intake_at) = m.month) AS intakes,
         count(*) FILTER (WHERE date_trunc('month', outcome_at) = m.month AND outcome_type IN ('Adoption', 'TransferOut', 'ReturnToOwner')) AS live_outcomes,
         count(*) FILTER (WHERE date_trunc('month', outcome_at) = m.month
                            AND coalesce(outcome_type NOT IN ('Adoption', 'TransferOut', 'ReturnToOwner'), true)) AS other_outcomes,
         count(*) FILTER (WHERE intake_at < m.month + INTERVAL 1 MONTH AND (outcome_at IS NULL OR outcome_at >= m.month + INTERVAL 1 MONTH)) AS closing
  FROM months m CROSS JOIN (SELECT DISTINCT species FROM v) s JOIN v ON v.species = s.species GROUP BY ALL
)
SELECT *, CASE WHEN live_outcomes + other_outcomes > 0 THEN 100.0 * live_outcomes / (live_outcomes + other_outcomes) END AS live_release_pct
FROM counted
