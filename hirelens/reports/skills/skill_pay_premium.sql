WITH paid AS (
    SELECT profession_id, experience, pay, clean_skills, count(*) OVER peers AS n, sum(pay) OVER peers AS total
    FROM ({{matched_postings}})
    WHERE pay IS NOT NULL
    WINDOW peers AS (PARTITION BY profession_id, experience)
)
SELECT profession_id, experience, skill, count(*) AS with_cnt, any_value(n) - with_cnt AS without_cnt,
       avg(pay) AS avg_pay_with, (any_value(total) - sum(pay)) / without_cnt AS avg_pay_without,
       avg_pay_with / avg_pay_without AS pay_ratio
FROM (SELECT *, unnest(clean_skills) AS skill FROM paid)
GROUP BY profession_id, experience, skill
HAVING with_cnt >= 5 AND without_cnt >= 5
