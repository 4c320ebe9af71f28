WITH ranked AS (
    SELECT dt, profession_id,
           rank() OVER (PARTITION BY lower_name ORDER BY greatest(
               CASE WHEN contains(lower_name, name) THEN length(name) END,
               CASE WHEN contains(lower_name, en_name) THEN length(en_name) END) DESC, profession_id) AS place
    FROM ({{matched_postings}})
    WHERE dt IS NOT NULL
)
SELECT date_trunc('week', dt)::DATE AS week_start, profession_id,
       count(*) AS matched_rows, count(*) FILTER (place = 1) AS primary_rows
FROM ranked
GROUP BY ALL
