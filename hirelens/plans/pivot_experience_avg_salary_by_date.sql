WITH matches AS ({{history_matches}})
SELECT city_id, profession_id, dt, COLUMNS('_avg_salary$') FROM ({{figures_of_matches}}) WHERE has_rur
