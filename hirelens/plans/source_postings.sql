SELECT * EXCLUDE (loaded_at) FROM vacancies
