SELECT v.* REPLACE (p.profession_id AS profession_id), v.profession_id AS collected_for, p.name, p.en_name
FROM ({{prepared_postings}}) v
JOIN professions p ON contains(v.lower_name, p.name) OR contains(v.lower_name, p.en_name)
