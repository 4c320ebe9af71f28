WITH week AS ({{weekly_metrics}})
SELECT metrics_mart.* FROM metrics_mart ANTI JOIN week USING (city_id, profession_id, dt)
UNION ALL
SELECT * FROM week
