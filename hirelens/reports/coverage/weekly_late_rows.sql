SELECT dt AS run_date, profession_id, count(*) AS row_cnt, count(*) FILTER (loaded_at::DATE > dt) AS late_cnt,
       late_cnt / row_cnt AS late_share, max(loaded_at::DATE - dt) FILTER (loaded_at::DATE > dt)::INT AS max_days_late
FROM ({{all_week_matches}})
GROUP BY dt, profession_id
