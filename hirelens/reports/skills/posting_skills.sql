SELECT DISTINCT vacancy_id, unnest(clean_skills) AS skill FROM ({{prepared_postings}}) WHERE vacancy_id IS NOT NULL
