SELECT city_id, profession_id, dt, name, count(*) AS cnt
FROM (SELECT city_id, profession_id, dt, unnest(skills) AS name FROM matches)
GROUP BY ALL
