SELECT vacancy_id, dt, profession_id, experience, pay, median(pay) OVER peers AS median_pay,
       CASE WHEN pay > 5 * median_pay THEN 'high' WHEN 5 * pay < median_pay THEN 'low' END AS side
FROM ({{matched_postings}})
WHERE pay IS NOT NULL
WINDOW peers AS (PARTITION BY profession_id, experience)
QUALIFY count(*) OVER peers >= 20 AND side IS NOT NULL
