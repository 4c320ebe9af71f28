SELECT profession_id, experience, count(*) AS pay_cnt, quantile_cont(pay, 0.1) AS p10, quantile_cont(pay, 0.25) AS p25,
       quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75, quantile_cont(pay, 0.9) AS p90
FROM ({{matched_postings}})
WHERE pay IS NOT NULL
GROUP BY ALL
