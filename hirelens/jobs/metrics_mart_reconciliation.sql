SELECT profession_id, dt,
       count(*) FILTER (kept.cnt = due.cnt) AS agreeing_cities,
       count(*) FILTER (kept.cnt <> due.cnt) AS stale_cities,
       count(*) FILTER (kept.cnt IS NULL) AS missing_cities,
       count(*) FILTER (due.cnt IS NULL) AS unfounded_cities,
       (coalesce(sum(due.cnt), 0) - coalesce(sum(kept.cnt), 0))::BIGINT AS cnt_shortfall
FROM ({{metrics_mart_repair}}) kept
FULL JOIN ({{stream_weekly_metrics}}) due USING (city_id, profession_id, dt)
WHERE dt BETWEEN DATE '2024-01-08' AND DATE '2024-06-03' AND isodow(dt) = 1
GROUP BY ALL
