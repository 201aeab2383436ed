-- Visits merged into custody episodes (overlap or start within a day of the running end), as plain SQL.
WITH v AS (
  SELECT animal_id, intake_at AS s, coalesce(outcome_at, TIMESTAMP '2025-12-31 23:59:00') AS e FROM visit
  WHERE intake_at <= coalesce(outcome_at, TIMESTAMP '2025-12-31 23:59:00')
),
flagged AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY animal_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s > max(e) OVER (PARTITION BY animal_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
            THEN 1 ELSE 0 END AS new_ep
  FROM v
),
numbered AS (SELECT *, sum(new_ep) OVER (PARTITION BY animal_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS ep FROM flagged)
SELECT animal_id, min(s) AS episode_start, max(e) AS episode_end, CAST(count(*) AS INTEGER) AS visits
FROM numbered GROUP BY animal_id, ep
