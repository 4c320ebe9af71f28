WITH taken AS (
    SELECT profession_id, clean_skills, dt >= DATE '2024-04-08' AS is_recent
    FROM ({{matched_postings}})
    WHERE dt BETWEEN DATE '2024-02-12' AND DATE '2024-06-02' AND len(clean_skills) > 0
),
sizes AS (
    SELECT profession_id, count(*) FILTER (NOT is_recent) AS m, count(*) FILTER (is_recent) AS n FROM taken GROUP BY 1
),
counts AS (
    SELECT profession_id, skill,
           count(*) FILTER (NOT is_recent) AS earlier_cnt, count(*) FILTER (is_recent) AS recent_cnt
    FROM (SELECT *, unnest(clean_skills) AS skill FROM taken)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT * EXCLUDE (m, n, p), earlier_cnt / m AS earlier_share, recent_cnt / n AS recent_share,
       (recent_share - earlier_share) / sqrt(p * (1 - p) * (1 / m + 1 / n)) AS z_score
FROM (SELECT *, (earlier_cnt + recent_cnt) / (m + n) AS p FROM counts JOIN sizes USING (profession_id))
WHERE m > 0 AND n > 0 AND p < 1 AND abs(z_score) >= 3
