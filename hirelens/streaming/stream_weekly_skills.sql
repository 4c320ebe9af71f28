WITH matches AS ({{all_week_matches}})
SELECT * FROM ({{mentions_of_matches}})
QUALIFY row_number() OVER (
    PARTITION BY profession_id, dt ORDER BY cnt DESC, city_id NULLS FIRST, name NULLS FIRST
) <= 50
