WITH mart_rows AS (
    SELECT true AS metric, profession_id, dt, cnt, true AS stored FROM metrics_mart
    UNION ALL SELECT false, profession_id, dt, cnt, true FROM skills_mart
    UNION ALL SELECT true, profession_id, dt, cnt, false FROM ({{missed_weeks_metrics}})
    UNION ALL SELECT false, profession_id, dt, cnt, false FROM ({{missed_weeks_skills}})
)
SELECT profession_id,
       count(*) FILTER (metric AND stored) > 0 AS metrics_done,
       count(*) FILTER (metric) AS metrics_rows,
       coalesce(sum(cnt) FILTER (metric), 0)::BIGINT AS metrics_cnt,
       count(*) FILTER (NOT metric AND stored) > 0 AS skills_done,
       count(*) FILTER (NOT metric) AS skills_rows,
       coalesce(sum(cnt) FILTER (NOT metric), 0)::BIGINT AS skills_cnt
FROM professions
LEFT JOIN (SELECT * FROM mart_rows WHERE dt = DATE '2024-06-03') USING (profession_id)
GROUP BY profession_id
