WITH counts AS (
    SELECT date_trunc('week', dt)::DATE AS week_start, profession_id, skill, count(*) AS n
    FROM ({{matched_skills}})
    GROUP BY ALL
),
ranked AS (
    SELECT *, CASE WHEN row_number() OVER by_count <= 50 THEN row_number() OVER by_count::INT END AS place
    FROM counts
    WINDOW by_count AS (PARTITION BY week_start, profession_id ORDER BY n DESC, skill)
)
SELECT week_start, profession_id, skill, coalesce(now.n, 0) AS row_cnt, coalesce(earlier.n, 0) AS previous_cnt,
       now.place AS rank, earlier.place AS previous_rank,
       CASE WHEN earlier.place IS NULL THEN 'entered' WHEN now.place IS NULL THEN 'left' ELSE 'stayed' END AS move
FROM ranked now
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM ranked) earlier USING (week_start, profession_id, skill)
WHERE coalesce(now.place, earlier.place) IS NOT NULL AND week_start BETWEEN DATE '2024-01-08' AND DATE '2024-05-27'
