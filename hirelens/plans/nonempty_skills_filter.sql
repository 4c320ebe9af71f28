SELECT vacancy_id, city_id, dt, len(skills) AS skills_n FROM vacancies WHERE len(skills) > 0
