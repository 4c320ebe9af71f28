WITH last_sightings AS (
    SELECT * FROM vacancies
    WHERE vacancy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vacancy_id, date_trunc('week', dt)
        ORDER BY loaded_at DESC, city_id DESC, profession DESC, salary_currency DESC, salary_from DESC, salary_to DESC,
                 experience DESC, schedule DESC
    ) = 1
)
SELECT * FROM (WITH vacancies AS (SELECT * FROM last_sightings) SELECT * FROM ({{stream_weekly_metrics}}))
