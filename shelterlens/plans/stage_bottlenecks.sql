-- Spells per care stage, by numbering the runs of each animal's whole history.
WITH labels AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'stage'),
r AS (
  SELECT *, row_number() OVER w AS n, lead(updated_at) OVER w AS next_at, lead(coalesce(status, '')) OVER w AS next_status, lead(stage_id) OVER w AS next_id,
         coalesce(status = 'A' AND lag(status) OVER w = 'A' AND lag(stage_id) OVER w = stage_id, false) AS goes_on
  FROM (SELECT DISTINCT animal_id, updated_at, status, stage_id, CASE status WHEN 'A' THEN 2 WHEN 'I' THEN 1 ELSE 0 END AS rank FROM status_history)
  WINDOW w AS (PARTITION BY animal_id ORDER BY updated_at, rank, stage_id)
),
runs AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY animal_id ORDER BY n) AS run FROM r),
spells AS (
  SELECT any_value(stage_id) AS stage_id, CAST(min(updated_at) AS DATE) AS since, CAST(arg_max(struct_pack(x := next_at), n).x AS DATE) AS until,
         arg_max(struct_pack(x := next_status), n).x AS next_status, arg_max(struct_pack(x := next_id), n).x AS next_id
  FROM runs WHERE status = 'A' GROUP BY animal_id, run
)
SELECT coalesce(a.label, 'Unknown') AS stage,
       CASE WHEN until IS NULL THEN 'No further row' WHEN next_status = 'A' THEN coalesce(b.label, 'Unknown') ELSE 'Inactive' END AS next_stage,
       count(*) AS spells, CAST(sum(until - since) AS BIGINT) AS total_days, median(until - since) AS median_days
FROM spells LEFT JOIN labels a ON a.code_id = stage_id LEFT JOIN labels b ON b.code_id = next_id GROUP BY ALL
