-- Weekly cases against the eight weeks before, by a join with those weeks.
WITH c AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'condition'),
dx AS (
  SELECT e.animal_id, e.created_at, e.diagnosed_at,
         CASE WHEN c.label IN ('Diarrhea', 'Diarrhea, acute, nonspecific', 'Diarrhea and vomiting, acute, nonspecific') THEN 'diarrhea'
              WHEN c.label IN ('Kennel cough', 'URI, feline') THEN 'uri'
              WHEN c.label = 'Ringworm, confirmed' THEN 'ringworm'
              WHEN c.label IN ('Parvovirus, canine', 'Parvovirus, feline, suspected', 'Parvovirus, feline, confirmed',
                               'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed') THEN 'parvo' END AS disease
  FROM exam_condition e JOIN c ON c.code_id = e.condition_id
),
bounds AS (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM exam_condition),
weeks AS (SELECT CAST(unnest(generate_series(lo - CAST(dayofweek(lo) AS INT), hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM bounds),
counts AS (
  SELECT g.disease, w.week_start, count(DISTINCT dx.animal_id) AS cases
  FROM weeks w CROSS JOIN (VALUES ('diarrhea'), ('uri'), ('parvo'), ('ringworm')) g(disease)
       LEFT JOIN dx ON dx.disease = g.disease AND CAST(dx.created_at AS DATE) BETWEEN w.week_start AND w.week_start + 6
  GROUP BY ALL
),
based AS (
  SELECT c.disease, c.week_start, c.cases, count(b.cases) AS n, avg(b.cases) AS m, stddev_samp(b.cases) AS s
  FROM counts c LEFT JOIN counts b ON b.disease = c.disease AND b.week_start BETWEEN c.week_start - 56 AND c.week_start - 7
  GROUP BY ALL
)
SELECT disease, week_start, cases, CASE WHEN n = 8 THEN m END AS baseline_mean, CASE WHEN n = 8 THEN s END AS baseline_sd,
       n = 8 AND cases > m + 2 * s + 0.000001 AS alert
FROM based
