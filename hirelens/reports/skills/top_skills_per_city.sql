SELECT city_id, profession_id, skill,
       row_number() OVER (
           PARTITION BY city_id, profession_id ORDER BY count(DISTINCT vacancy_id) DESC, skill
       )::INT AS rank,
       count(DISTINCT vacancy_id) AS posting_cnt
FROM ({{matched_skills}})
WHERE vacancy_id IS NOT NULL
GROUP BY city_id, profession_id, skill
QUALIFY rank <= 50
