-- Age in weeks at each intake with life stage and kitten band, as plain SQL.
WITH a AS (
  SELECT a.animal_id, s.label AS species, CAST(a.date_of_birth AS DATE) AS dob
  FROM animal a LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s
    ON a.species_id = s.code_id
  WHERE a.date_of_birth IS NOT NULL
),
w AS (
  SELECT v.visit_id, v.animal_id, a.species,
         CAST(floor((date_diff('day', DATE '1970-01-01', CAST(v.intake_at AS DATE)) + 4) / 7)
              - floor((date_diff('day', DATE '1970-01-01', a.dob) + 4) / 7) AS INTEGER) AS age_weeks
  FROM visit v JOIN a ON a.animal_id = v.animal_id
)
SELECT visit_id, animal_id, species, age_weeks,
       CASE WHEN age_weeks >= 20 THEN 'Adult' WHEN species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS life_stage,
       CASE WHEN age_weeks BETWEEN 0 AND 2 THEN '0-2 wks' WHEN age_weeks BETWEEN 3 AND 6 THEN '3-6 wks'
            WHEN age_weeks BETWEEN 7 AND 12 THEN '7-12 wks' WHEN age_weeks BETWEEN 13 AND 20 THEN '13-20 wks' END AS age_band
FROM w
