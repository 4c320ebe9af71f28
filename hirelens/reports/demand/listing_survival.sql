WITH spans AS (
    SELECT profession_id, (max(dt) - min(dt) + 1)::INT AS age, max(dt) < DATE '2024-06-08' - 14 AS has_closed
    FROM ({{matched_postings}})
    WHERE vacancy_id IS NOT NULL AND dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-08'
    GROUP BY profession_id, vacancy_id
),
steps AS (
    SELECT profession_id, listed_days, count(*) FILTER (age >= listed_days) AS at_risk,
           count(*) FILTER (age = listed_days AND has_closed) AS closed_cnt
    FROM (SELECT DISTINCT profession_id, age AS listed_days FROM spans) JOIN spans USING (profession_id)
    GROUP BY ALL
)
SELECT *, product(1 - closed_cnt / at_risk) OVER (PARTITION BY profession_id ORDER BY listed_days) AS survival
FROM steps
