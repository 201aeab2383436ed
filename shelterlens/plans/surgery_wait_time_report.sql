-- The waiting-time report's year-to-date bucket rows for the last complete month.
WITH latest_event AS (SELECT max(outcome_at) AS "at" FROM visit UNION ALL SELECT max(status_at) AS "at" FROM intake_status UNION ALL SELECT max(updated_at) AS "at" FROM status_history UNION ALL SELECT max(updated_at) AS "at" FROM location_history UNION ALL SELECT max(created_at) AS "at" FROM exam_condition UNION ALL SELECT max(created_at) AS "at" FROM exam_treatment UNION ALL SELECT max(created_at) AS "at" FROM euthanasia),
buckets AS (
WITH waits AS (
WITH species AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species'),
stages AS (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'stage'),
pets AS (
  SELECT a.animal_id, s.label AS species, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a JOIN species s ON a.species_id = s.code_id
  WHERE s.label IN ('Cat', 'Dog', 'Rabbit') AND a.date_of_birth IS NOT NULL
),
tr AS (
  SELECT t.exam_treatment_id, t.animal_id, t.status_at, CAST(date_trunc('month', t.status_at) AS DATE) AS m,
         CASE WHEN trim(t.medication) = 'Ovariohysterectomy' THEN 'Spay'
              WHEN trim(t.medication) IN ('Orchidectomy', 'Orchidectomy, cryptorchid') THEN 'Neuter'
              WHEN trim(t.medication) IN ('Dental Dehiscence Repair', 'Dental Extraction', 'Dental Extraction, Difficult',
                                          'Dental COHAT (Lv 1-3)', 'Dental COHAT (Lv 4-5)', 'COHAT') THEN 'Dental' END AS category
  FROM exam_treatment t
  WHERE CAST(t.status_at AS DATE) < last_day(CAST(t.status_at AS DATE))
),
st AS (
  SELECT CAST(date_trunc('month', h.updated_at) AS DATE) AS m, h.animal_id,
         min(h.updated_at) FILTER (WHERE s.label = 'Post -Op') AS post, min(h.updated_at) FILTER (WHERE s.label = 'Evaluate') AS ev
  FROM status_history h JOIN stages s ON s.code_id = h.stage_id
  WHERE s.label IN ('Evaluate', 'Post -Op') AND CAST(h.updated_at AS DATE) < last_day(CAST(h.updated_at AS DATE))
  GROUP BY 1, 2
),
with_intake AS (
  SELECT tr.*, (SELECT max(v.intake_at) FROM visit v
                WHERE v.animal_id = tr.animal_id AND v.intake_at < tr.status_at AND v.intake_at >= TIMESTAMP '2019-01-01'
                  AND lower(rtrim(v.intake_type)) IN ('stray', 'ownersurrender', 'transferin', '[return]')) AS intake_at
  FROM tr WHERE category IS NOT NULL
),
cand AS (
  SELECT w.*, p.species, st.post, st.ev,
         row_number() OVER (PARTITION BY w.m, w.animal_id, w.category ORDER BY w.status_at, w.exam_treatment_id) AS rn
  FROM with_intake w JOIN pets p ON p.animal_id = w.animal_id JOIN st ON st.m = w.m AND st.animal_id = w.animal_id
  WHERE w.intake_at IS NOT NULL
    AND floor((date_diff('day', DATE '1970-01-01', CAST(w.intake_at AS DATE)) + 4) / 7)
        - floor((date_diff('day', DATE '1970-01-01', p.dob) + 4) / 7) >= 7
)
SELECT m AS report_month, animal_id, species, category, intake_at, status_at AS surgery_at,
       CAST(date_diff('day', CAST(intake_at AS DATE), CAST(status_at AS DATE)) AS INTEGER) AS wait_days,
       CASE category WHEN 'Spay' THEN 8 WHEN 'Neuter' THEN 7 ELSE 14 END AS goal_days, '7 wks+' AS age_group
FROM cand WHERE rn = 1
),
months AS (
  SELECT CAST(unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH)) AS DATE) AS report_month
  FROM waits
),
combos AS (SELECT DISTINCT category, species FROM waits),
rows AS (
  SELECT report_month, animal_id, species, category, wait_days FROM waits
  UNION ALL
  SELECT m.report_month, NULL, c.species, c.category, NULL FROM months m CROSS JOIN combos c
)
SELECT report_month, animal_id, species, category, wait_days,
       CASE category WHEN 'Spay' THEN 8 WHEN 'Neuter' THEN 7 ELSE 14 END AS goal_days,
       CASE WHEN wait_days < 10 THEN 1 ELSE 0 END AS lt10,
       CASE WHEN wait_days BETWEEN 10 AND 20 THEN 1 ELSE 0 END AS d10_20,
       CASE WHEN wait_days > 20 THEN 1 ELSE 0 END AS gt20
FROM rows
),
params AS (SELECT CAST(date_trunc('month', greatest(CAST(max(intake_at) AS DATE), (SELECT CAST(max("at") AS DATE) FROM latest_event))) - INTERVAL 1 MONTH AS DATE) AS m, CAST(date_trunc('year', CAST(date_trunc('month', greatest(CAST(max(intake_at) AS DATE), (SELECT CAST(max("at") AS DATE) FROM latest_event))) - INTERVAL 1 MONTH AS DATE)) AS DATE) AS y0 FROM visit)
SELECT b.* FROM buckets b, params WHERE b.report_month BETWEEN params.y0 AND params.m
