-- Days each distinct location row lasted until the animal's next row, as plain SQL.
WITH d AS (SELECT DISTINCT animal_id, location_id, updated_at FROM location_history)
SELECT animal_id, location_id, updated_at,
       CAST(date_diff('day', CAST(updated_at AS DATE),
                      coalesce(CAST(lead(updated_at) OVER (PARTITION BY animal_id ORDER BY updated_at, location_id) AS DATE),
                               DATE '2025-12-31')) AS INTEGER) AS dwell_days
FROM d
