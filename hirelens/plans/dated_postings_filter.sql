SELECT vacancy_id, city_id, profession, dt_t AS dt FROM vacancies WHERE dt_t IS NOT NULL
