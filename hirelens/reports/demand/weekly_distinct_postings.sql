SELECT date_trunc('week', dt)::DATE AS week_start, city_id, profession_id, count(*) AS cnt,
       count(DISTINCT vacancy_id) AS posting_cnt,
       count(DISTINCT vacancy_id) FILTER (first_dt >= date_trunc('week', dt)) AS new_posting_cnt
FROM ({{matched_postings}})
JOIN (SELECT vacancy_id, min(dt) AS first_dt FROM vacancies GROUP BY ALL) USING (vacancy_id)
WHERE dt IS NOT NULL
GROUP BY 1, 2, 3
