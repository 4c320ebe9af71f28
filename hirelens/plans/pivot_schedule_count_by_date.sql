WITH matches AS ({{history_matches}})
SELECT city_id, profession_id, dt, COLUMNS('_schedule_cnt$') FROM ({{figures_of_matches}})
