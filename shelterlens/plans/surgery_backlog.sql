-- Animals waiting for surgery at each month end, from every animal's rows up to that day.
WITH labels AS (SELECT DISTINCT code_set, code_id, label FROM code_list),
r AS (
  SELECT animal_id, updated_at, row_number() OVER (PARTITION BY animal_id ORDER BY updated_at, rank, stage_id) AS n,
         coalesce(status = 'A' AND label = 'Surgery Needed', false) AS waiting
  FROM (SELECT DISTINCT animal_id, updated_at, status, stage_id, CASE status WHEN 'A' THEN 2 WHEN 'I' THEN 1 ELSE 0 END AS rank FROM status_history)
       LEFT JOIN labels l ON l.code_set = 'stage' AND l.code_id = stage_id
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM r
),
latest AS (
  SELECT m, animal_id, max(n) AS n FROM months JOIN r ON r.updated_at < m + INTERVAL 1 MONTH GROUP BY ALL
),
waits AS (
  SELECT l.m, l.animal_id, l.n, coalesce(max(o.n), 0) AS before
  FROM latest l JOIN r ON r.animal_id = l.animal_id AND r.n = l.n AND r.waiting AND last_day(l.m) - CAST(r.updated_at AS DATE) <= 365
       LEFT JOIN r o ON o.animal_id = l.animal_id AND o.n < l.n AND NOT o.waiting
  GROUP BY ALL
)
SELECT w.m AS report_month, w.animal_id, s.label AS species, r.updated_at AS waiting_since,
       CAST(last_day(w.m) - CAST(r.updated_at AS DATE) AS INT) AS days_waiting
FROM waits w JOIN r ON r.animal_id = w.animal_id AND r.n = w.before + 1 JOIN animal a ON a.animal_id = w.animal_id
     LEFT JOIN labels s ON s.code_set = 'species' AND s.code_id = a.species_id
