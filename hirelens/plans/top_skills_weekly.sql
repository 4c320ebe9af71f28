SELECT *,
       row_number() OVER (
           PARTITION BY profession_id ORDER BY cnt DESC, city_id NULLS FIRST, name NULLS FIRST
       )::INT AS rank
FROM ({{skill_counts}})
QUALIFY rank <= 50
