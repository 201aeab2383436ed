-- Adoptions with the earliest return within 180 days, as plain SQL.
WITH ad AS (SELECT visit_id, animal_id, outcome_at AS adopted_at FROM visit
            WHERE outcome_type = 'Adoption' AND outcome_at IS NOT NULL),
r AS (
  SELECT ad.visit_id, arg_min(v.visit_id, (v.intake_at, v.visit_id)) AS rid, min(v.intake_at) AS rin
  FROM ad JOIN visit v ON v.animal_id = ad.animal_id AND v.visit_id <> ad.visit_id AND v.intake_at > ad.adopted_at
                      AND v.intake_at <= ad.adopted_at + INTERVAL 180 DAY
  GROUP BY ad.visit_id
)
SELECT ad.visit_id, ad.animal_id, ad.adopted_at, r.rid AS returned_visit_id,
       CAST(date_diff('day', CAST(ad.adopted_at AS DATE), CAST(r.rin AS DATE)) AS INTEGER) AS days_to_return
FROM ad LEFT JOIN r ON r.visit_id = ad.visit_id
