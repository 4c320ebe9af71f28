WITH matches AS ({{week_matches}})
SELECT city_id, profession_id, dt, cnt, avg_salary FROM ({{figures_of_matches}})
