SELECT vacancy_id, city_id, profession_id, experience, schedule, len(skills) AS skills_n, salary
FROM ({{matched_postings}})
