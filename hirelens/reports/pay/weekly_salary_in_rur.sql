WITH rated AS (
    SELECT *, CASE WHEN salary_currency = 'RUR' THEN 1 ELSE (
        SELECT rur_per_unit FROM currency_rates
        WHERE currency = salary_currency AND rate_date <= dt AND rur_per_unit > 0
        ORDER BY rate_date DESC, published_at DESC, rur_per_unit DESC
        LIMIT 1
    ) END AS rate
    FROM ({{matched_postings}})
    WHERE dt IS NOT NULL AND salary IS NOT NULL
)
SELECT date_trunc('week', dt)::DATE AS week_start, city_id, profession_id, count(rate) AS converted_cnt,
       count(*) - count(rate) AS unconverted_cnt, avg(salary * rate) AS avg_salary_rur
FROM rated
GROUP BY ALL
