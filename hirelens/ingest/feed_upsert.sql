SELECT vacancy_id, source, seen_at, city_id, profession, salary_currency, salary_from, salary_to, dt
FROM (
    SELECT *, 'stored' AS source, loaded_at AS seen_at FROM vacancies
    UNION ALL BY NAME
    SELECT *, 'feed' AS source, received_at AS seen_at FROM ({{feed_load}}) JOIN vacancy_feed USING (line_id)
)
WHERE vacancy_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vacancy_id
    ORDER BY seen_at DESC, source = 'feed' DESC, line_id DESC, city_id DESC, profession DESC, salary_currency DESC,
             salary_from DESC, salary_to DESC, dt DESC
) = 1
