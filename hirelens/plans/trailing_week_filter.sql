SELECT vacancy_id, city_id, profession, dt FROM vacancies WHERE dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
