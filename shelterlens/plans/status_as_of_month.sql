-- Status rows at each animal's latest instant within the year before each month start, as plain SQL.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM status_history
),
latest AS (
  SELECT mo.m, h.animal_id, max(h.updated_at) AS u
  FROM months mo JOIN status_history h ON h.updated_at > mo.m - INTERVAL 1 YEAR AND h.updated_at <= mo.m
  GROUP BY mo.m, h.animal_id
)
SELECT DISTINCT l.m AS month_start, h.animal_id, h.stage_id, h.status, h.updated_at, h.operation_primary_id
FROM latest l JOIN status_history h ON h.animal_id = l.animal_id AND h.updated_at = l.u
