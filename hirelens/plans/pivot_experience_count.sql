WITH matches AS ({{week_matches}})
SELECT city_id, profession_id, dt, no_experience_cnt, between_1_and_3_cnt, between_3_and_6_cnt, more_than_6_cnt
FROM ({{figures_of_matches}})
