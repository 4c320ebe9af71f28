SELECT run_date, city_id, profession_id, count(vacancy_id) AS cnt, count(DISTINCT vacancy_id) AS posting_cnt,
       avg(pay) AS avg_pay
FROM (SELECT *, dt + unnest([1, 2, 3, 4, 5, 6, 7]) AS run_date FROM ({{matched_postings}}))
WHERE city_id IS NOT NULL AND run_date BETWEEN DATE '2024-01-08' AND DATE '2024-06-03'
GROUP BY ALL
