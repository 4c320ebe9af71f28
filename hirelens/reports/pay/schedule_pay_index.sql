SELECT profession_id, schedule, count(*) AS observation_cnt, avg(pay) AS avg_pay, avg(expected) AS expected_pay,
       avg(pay) / avg(expected) AS pay_index
FROM (
    SELECT *, avg(pay) OVER (PARTITION BY profession_id, experience, city_id) AS expected
    FROM ({{matched_postings}})
    WHERE pay IS NOT NULL AND schedule IN ('flexible', 'remote', 'fullDay', 'shift', 'flyInFlyOut')
)
GROUP BY ALL
