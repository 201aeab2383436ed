-- Probable double registrations, by comparing all records of one species and birth day.
WITH a AS (
  SELECT animal_id, species_id, CAST(date_of_birth AS DATE) AS born, upper(sex) AS sex,
         trim(regexp_replace(trim(lower(name), ' '), '^tnr ', ''), ' ') AS name
  FROM animal WHERE date_of_birth IS NOT NULL
)
SELECT a.animal_id, b.animal_id AS other_animal_id, CASE WHEN a.name = b.name THEN 0 ELSE 1 END AS name_distance
FROM a JOIN a b ON a.species_id = b.species_id AND a.born = b.born AND a.animal_id < b.animal_id
WHERE a.name <> '' AND b.name <> '' AND coalesce(a.sex || b.sex NOT IN ('FM', 'MF'), true)
  AND (a.name = b.name OR (least(length(a.name), length(b.name)) >= 4
       AND CASE length(a.name) - length(b.name)  -- one character replaced, or left out of the longer name
             WHEN 0 THEN len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1
             WHEN 1 THEN list_contains(list_transform(range(1, length(a.name) + 1), lambda i: left(a.name, i - 1) || substr(a.name, i + 1)), b.name)
             WHEN -1 THEN list_contains(list_transform(range(1, length(b.name) + 1), lambda i: left(b.name, i - 1) || substr(b.name, i + 1)), a.name)
             ELSE false END))
