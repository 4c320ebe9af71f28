WITH spans AS (
    SELECT profession_id, vacancy_id, min(dt) AS first_dt, max(dt) AS last_dt
    FROM ({{matched_postings}})
    WHERE vacancy_id IS NOT NULL AND dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-08'
    GROUP BY ALL
),
open_days AS (SELECT *, unnest(generate_series(first_dt, last_dt, INTERVAL 1 DAY))::DATE AS dt FROM spans),
days AS (
    SELECT profession_id, unnest(generate_series(DATE '2024-01-01', DATE '2024-06-08', INTERVAL 1 DAY))::DATE AS dt
    FROM professions
)
SELECT profession_id, dt, count(vacancy_id) AS open_cnt, count(*) FILTER (dt = first_dt) AS opened_cnt,
       count(*) FILTER (dt = last_dt) AS closed_cnt, avg(dt - first_dt) AS avg_age_days
FROM days LEFT JOIN open_days USING (profession_id, dt)
GROUP BY profession_id, dt
