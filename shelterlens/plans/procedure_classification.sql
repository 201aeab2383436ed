-- Each treatment's category, species group and imputed sex, as plain SQL.
SELECT t.exam_treatment_id, t.animal_id, t.medication,
       CASE WHEN trim(t.medication) = 'Ovariohysterectomy' THEN 'Spay'
            WHEN trim(t.medication) IN ('Orchidectomy', 'Orchidectomy, cryptorchid', 'Orchidectomy Inguinal',
                                        'Orchidectomy Intra-Ab Crytorch') THEN 'Neuter'
            WHEN trim(t.medication) IN ('Dental Dehiscence Repair', 'Dental Extraction', 'Dental Extraction, Difficult',
                                        'Dental COHAT (Lv 1-3)', 'Dental COHAT (Lv 4-5)') THEN 'Dental'
            ELSE 'Other' END AS category,
       CASE WHEN s.label IS NULL THEN NULL WHEN s.label IN ('Cat', 'Dog') THEN s.label ELSE 'Special Species' END AS species_group,
       CASE WHEN a.sex = 'U' AND trim(t.medication) = 'Ovariohysterectomy' THEN 'F'
            WHEN a.sex = 'U' AND trim(t.medication) = 'Orchidectomy' THEN 'M' ELSE a.sex END AS sex
FROM exam_treatment t
LEFT JOIN animal a ON a.animal_id = t.animal_id
LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') s ON s.code_id = a.species_id
