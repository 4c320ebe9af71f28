SELECT lower_name, count(*) AS row_cnt, count(DISTINCT vacancy_id) AS posting_cnt, count(DISTINCT city_id) AS city_cnt,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM ({{covered_postings}})
WHERE NOT covered
GROUP BY lower_name
