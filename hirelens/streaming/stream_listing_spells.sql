WITH days AS (
    SELECT vacancy_id, dt, count(*) AS n, dt - lag(dt) OVER (PARTITION BY vacancy_id ORDER BY dt) AS gap
    FROM vacancies
    WHERE vacancy_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY vacancy_id, dt
)
SELECT vacancy_id, min(dt) AS first_dt, max(dt) AS last_dt, (max(dt) - min(dt) + 1)::INT AS listed_days,
       sum(n)::BIGINT AS sightings
FROM (SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY vacancy_id ORDER BY dt) AS spell FROM days)
GROUP BY vacancy_id, spell
