SELECT dt, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept, count(DISTINCT vacancy_id) AS posting_cnt,
       max(loaded_at) AS last_loaded_at
FROM (SELECT *, count(*) AS copies FROM vacancies GROUP BY ALL)
GROUP BY dt
