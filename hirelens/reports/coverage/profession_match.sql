SELECT vacancy_id, city_id, dt, profession_id, lower_name,
       CASE WHEN contains(lower_name, name) AND contains(lower_name, en_name) THEN 'both'
            WHEN contains(lower_name, name) THEN 'name'
            ELSE 'en_name' END AS matched_by,
       salary_currency, salary
FROM ({{matched_postings}})
