WITH days AS (SELECT unnest([DATE '2024-05-26', DATE '2024-05-27', DATE '2024-05-28']) AS run_date),
m AS (SELECT dt AS run_date, profession_id, count(*) AS n, sum(cnt) AS cnt
      FROM ({{stream_weekly_metrics}}) GROUP BY ALL),
s AS (SELECT dt AS run_date, profession_id, count(*) AS n, sum(cnt) AS cnt
      FROM ({{stream_weekly_skills}}) GROUP BY ALL)
SELECT run_date, profession_id, name AS request_phrase, '1' AS request_city, run_date - 1 AS request_date,
       coalesce(m.n, 0) AS metrics_added, coalesce(m.cnt, 0)::BIGINT AS metrics_cnt,
       coalesce(s.n, 0) AS skills_added, coalesce(s.cnt, 0)::BIGINT AS skills_cnt
FROM (SELECT * FROM days, professions)
LEFT JOIN m USING (run_date, profession_id)
LEFT JOIN s USING (run_date, profession_id)
