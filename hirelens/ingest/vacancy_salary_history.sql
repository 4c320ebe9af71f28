WITH offers AS (
    SELECT vacancy_id, loaded_at, salary_currency, salary_from, salary_to
    FROM vacancies
    WHERE vacancy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vacancy_id, loaded_at ORDER BY salary_currency DESC, salary_from DESC, salary_to DESC
    ) = 1
),
starts AS (
    SELECT * FROM offers
    WINDOW loads AS (PARTITION BY vacancy_id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1
         OR salary_currency IS DISTINCT FROM lag(salary_currency) OVER loads
         OR salary_from IS DISTINCT FROM lag(salary_from) OVER loads
         OR salary_to IS DISTINCT FROM lag(salary_to) OVER loads
)
SELECT vacancy_id, row_number() OVER versions::INT AS version, salary_currency, salary_from, salary_to,
       loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY vacancy_id ORDER BY loaded_at)
