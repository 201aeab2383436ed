-- Invoice lines whose trimmed date reads as YYYY-MM-DD HH:MM or YYYY-MM-DD, parsed, as plain SQL.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(invoice_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
                   THEN try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M')
                 WHEN regexp_full_match(trim(invoice_date), '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(trim(invoice_date), '%Y-%m-%d') END AS invoice_at
  FROM clinic_invoice
)
SELECT invoice_at, department, business_name, animal_code, patient_name, species, product_name, staff_member,
       case_owner, source_file
FROM p WHERE invoice_at IS NOT NULL
