SELECT city_id, profession_id, dt, canonical AS name, sum(mentions.cnt)::BIGINT AS cnt
FROM ({{skill_counts}}) mentions JOIN ({{skill_spelling_map}}) ON skill = lower(trim(mentions.name, ' '))
GROUP BY city_id, profession_id, dt, canonical
QUALIFY row_number() OVER (
    PARTITION BY profession_id ORDER BY sum(mentions.cnt) DESC, city_id NULLS FIRST, canonical
) <= 50
