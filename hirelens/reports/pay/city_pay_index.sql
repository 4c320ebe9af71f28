SELECT city_id, areas.name AS city_name, count(*) AS observation_cnt, avg(pay) AS avg_pay,
       avg(expected) AS expected_pay, avg(pay) / avg(expected) AS pay_index
FROM (
    SELECT city_id, pay, avg(pay) OVER (PARTITION BY profession_id, experience) AS expected
    FROM ({{matched_postings}})
    WHERE pay IS NOT NULL
)
LEFT JOIN areas ON area_id = city_id
WHERE city_id IS NOT NULL
GROUP BY ALL
