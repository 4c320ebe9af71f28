SELECT *, row_number() OVER by_count::INT AS rank
FROM ({{skill_counts_by_date}})
WINDOW by_count AS (PARTITION BY profession_id ORDER BY cnt DESC, city_id NULLS FIRST, dt, name NULLS FIRST)
QUALIFY rank <= 50
