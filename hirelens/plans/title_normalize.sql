SELECT vacancy_id, profession, lower_name FROM ({{prepared_postings}})
