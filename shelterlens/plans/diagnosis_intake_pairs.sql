-- Diagnoses paired with intakes of the same animal 4 to 365 calendar days earlier, as plain SQL.
SELECT e.exam_condition_id, v.visit_id, e.animal_id,
       CAST(date_diff('day', CAST(v.intake_at AS DATE), CAST(e.created_at AS DATE)) AS INTEGER) AS day_gap
FROM exam_condition e JOIN visit v ON v.animal_id = e.animal_id
WHERE date_diff('day', CAST(v.intake_at AS DATE), CAST(e.created_at AS DATE)) BETWEEN 4 AND 365
