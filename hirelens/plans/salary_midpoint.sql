SELECT vacancy_id, salary_currency, salary_from, salary_to, salary FROM ({{prepared_postings}})
