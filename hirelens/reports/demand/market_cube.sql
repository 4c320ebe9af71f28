SELECT profession_id, month_start, city_id, experience, grouping(month_start) = 1 AS all_months,
       grouping(city_id) = 1 AS all_cities, grouping(experience) = 1 AS all_experience,
       count(*) AS row_cnt, count(DISTINCT vacancy_id) AS posting_cnt, avg(pay) AS avg_pay
FROM (SELECT *, date_trunc('month', dt)::DATE AS month_start FROM ({{matched_postings}}))
GROUP BY profession_id, CUBE (month_start, city_id, experience)
