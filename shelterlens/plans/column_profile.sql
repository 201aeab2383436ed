-- Longest text value, export width and NULL count per column of three tables, as plain SQL.
SELECT 'clinic_invoice' AS table_name, 'invoice_date' AS column_name, CAST(coalesce(max(length(CAST(invoice_date AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(invoice_date AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(invoice_date) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'department' AS column_name, CAST(coalesce(max(length(CAST(department AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(department AS VARCHAR))), 0), 10) + 2 AS INTEGER) AS width, count(*) - count(department) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'business_name' AS column_name, CAST(coalesce(max(length(CAST(business_name AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(business_name AS VARCHAR))), 0), 13) + 2 AS INTEGER) AS width, count(*) - count(business_name) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'animal_code' AS column_name, CAST(coalesce(max(length(CAST(animal_code AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(animal_code AS VARCHAR))), 0), 11) + 2 AS INTEGER) AS width, count(*) - count(animal_code) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'patient_name' AS column_name, CAST(coalesce(max(length(CAST(patient_name AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(patient_name AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(patient_name) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'species' AS column_name, CAST(coalesce(max(length(CAST(species AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(species AS VARCHAR))), 0), 7) + 2 AS INTEGER) AS width, count(*) - count(species) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'product_name' AS column_name, CAST(coalesce(max(length(CAST(product_name AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(product_name AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(product_name) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'staff_member' AS column_name, CAST(coalesce(max(length(CAST(staff_member AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(staff_member AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(staff_member) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'case_owner' AS column_name, CAST(coalesce(max(length(CAST(case_owner AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(case_owner AS VARCHAR))), 0), 10) + 2 AS INTEGER) AS width, count(*) - count(case_owner) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'clinic_invoice' AS table_name, 'source_file' AS column_name, CAST(coalesce(max(length(CAST(source_file AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(source_file AS VARCHAR))), 0), 11) + 2 AS INTEGER) AS width, count(*) - count(source_file) AS null_count FROM clinic_invoice
UNION ALL
SELECT 'animal' AS table_name, 'animal_id' AS column_name, CAST(coalesce(max(length(CAST(animal_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(animal_id AS VARCHAR))), 0), 9) + 2 AS INTEGER) AS width, count(*) - count(animal_id) AS null_count FROM animal
UNION ALL
SELECT 'animal' AS table_name, 'name' AS column_name, CAST(coalesce(max(length(CAST(name AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(name AS VARCHAR))), 0), 4) + 2 AS INTEGER) AS width, count(*) - count(name) AS null_count FROM animal
UNION ALL
SELECT 'animal' AS table_name, 'species_id' AS column_name, CAST(coalesce(max(length(CAST(species_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(species_id AS VARCHAR))), 0), 10) + 2 AS INTEGER) AS width, count(*) - count(species_id) AS null_count FROM animal
UNION ALL
SELECT 'animal' AS table_name, 'sex' AS column_name, CAST(coalesce(max(length(CAST(sex AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(sex AS VARCHAR))), 0), 3) + 2 AS INTEGER) AS width, count(*) - count(sex) AS null_count FROM animal
UNION ALL
SELECT 'animal' AS table_name, 'date_of_birth' AS column_name, CAST(coalesce(max(length(CAST(date_of_birth AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(date_of_birth AS VARCHAR))), 0), 13) + 2 AS INTEGER) AS width, count(*) - count(date_of_birth) AS null_count FROM animal
UNION ALL
SELECT 'exam_treatment' AS table_name, 'exam_treatment_id' AS column_name, CAST(coalesce(max(length(CAST(exam_treatment_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(exam_treatment_id AS VARCHAR))), 0), 17) + 2 AS INTEGER) AS width, count(*) - count(exam_treatment_id) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'exam_id' AS column_name, CAST(coalesce(max(length(CAST(exam_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(exam_id AS VARCHAR))), 0), 7) + 2 AS INTEGER) AS width, count(*) - count(exam_id) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'animal_id' AS column_name, CAST(coalesce(max(length(CAST(animal_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(animal_id AS VARCHAR))), 0), 9) + 2 AS INTEGER) AS width, count(*) - count(animal_id) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'treatment_id' AS column_name, CAST(coalesce(max(length(CAST(treatment_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(treatment_id AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(treatment_id) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'medication' AS column_name, CAST(coalesce(max(length(CAST(medication AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(medication AS VARCHAR))), 0), 10) + 2 AS INTEGER) AS width, count(*) - count(medication) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'status_at' AS column_name, CAST(coalesce(max(length(CAST(status_at AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(status_at AS VARCHAR))), 0), 9) + 2 AS INTEGER) AS width, count(*) - count(status_at) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'created_at' AS column_name, CAST(coalesce(max(length(CAST(created_at AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(created_at AS VARCHAR))), 0), 10) + 2 AS INTEGER) AS width, count(*) - count(created_at) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'site_id' AS column_name, CAST(coalesce(max(length(CAST(site_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(site_id AS VARCHAR))), 0), 7) + 2 AS INTEGER) AS width, count(*) - count(site_id) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'performed_by' AS column_name, CAST(coalesce(max(length(CAST(performed_by AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(performed_by AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(performed_by) AS null_count FROM exam_treatment
UNION ALL
SELECT 'exam_treatment' AS table_name, 'assistant_id' AS column_name, CAST(coalesce(max(length(CAST(assistant_id AS VARCHAR))), 0) AS INTEGER) AS max_length, CAST(greatest(coalesce(max(length(CAST(assistant_id AS VARCHAR))), 0), 12) + 2 AS INTEGER) AS width, count(*) - count(assistant_id) AS null_count FROM exam_treatment
