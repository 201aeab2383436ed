-- Latest intake strictly before each month start, per animal, as plain SQL.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(intake_at)), date_trunc('month', max(intake_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM visit
)
SELECT mo.m AS month_start, v.animal_id, max(v.intake_at) AS intake_at,
       arg_min(v.visit_id, (-epoch_us(v.intake_at), v.visit_id)) AS visit_id
FROM months mo JOIN visit v ON v.intake_at < mo.m
GROUP BY mo.m, v.animal_id
