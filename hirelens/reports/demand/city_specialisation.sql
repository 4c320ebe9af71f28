WITH counts AS (
    SELECT city_id, profession_id, count(*) AS row_cnt,
           sum(count(*)) OVER (PARTITION BY profession_id) AS profession_rows
    FROM ({{matched_postings}})
    WHERE city_id IS NOT NULL
    GROUP BY city_id, profession_id
),
cities AS (SELECT city_id, count(*) AS city_rows FROM vacancies GROUP BY ALL)
SELECT city_id, profession_id,
       row_number() OVER (PARTITION BY city_id ORDER BY row_cnt / profession_rows DESC, profession_id)::INT AS rank,
       row_cnt, (row_cnt / city_rows) / (profession_rows / (SELECT count(city_id) FROM vacancies)) AS location_quotient
FROM counts JOIN cities USING (city_id)
WHERE row_cnt >= 3
QUALIFY rank <= 5
