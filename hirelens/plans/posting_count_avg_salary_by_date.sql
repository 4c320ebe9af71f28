WITH matches AS ({{history_matches}})
SELECT city_id, profession_id, dt, cnt, avg_salary FROM ({{figures_of_matches}})
