WITH fates AS (
    SELECT *, CASE WHEN dt_t IS NULL THEN 'no_date'
                   WHEN city_id IS NULL THEN 'no_city'
                   WHEN bool_or(salary_currency = 'RUR') OVER (PARTITION BY profession_id, city_id, dt_t)
                   THEN 'reported'
                   ELSE 'no_rur' END AS fate
    FROM ({{matched_postings}})
)
SELECT profession_id, count(fate) AS matched_rows,
       count(*) FILTER (fate = 'no_date') AS no_date_rows,
       count(*) FILTER (fate = 'no_city') AS no_city_rows,
       count(*) FILTER (fate = 'no_rur') AS no_rur_rows,
       count(*) FILTER (fate = 'reported') AS reported_rows,
       count(*) FILTER (fate = 'reported' AND salary IS NULL) AS no_salary_rows,
       count(salary) FILTER (fate = 'reported' AND salary_currency IS DISTINCT FROM 'RUR') AS foreign_salary_rows
FROM professions LEFT JOIN fates USING (profession_id)
GROUP BY profession_id
