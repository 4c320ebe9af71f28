WITH months AS (
    SELECT profession_id, date_trunc('month', dt_t)::DATE AS month_start, count(*) AS pay_cnt, median(pay) AS median_pay
    FROM ({{matched_postings}})
    WHERE pay IS NOT NULL AND dt_t IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.median_pay / previous.median_pay - 1 AS monthly_change,
       m.median_pay / arg_min(m.median_pay, m.month_start) OVER (PARTITION BY m.profession_id) AS pay_index
FROM months m
LEFT JOIN months previous
       ON previous.profession_id = m.profession_id AND previous.month_start + INTERVAL 1 MONTH = m.month_start
