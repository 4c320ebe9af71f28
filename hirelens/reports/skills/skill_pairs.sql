WITH lists AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, clean_skills FROM ({{prepared_postings}}) WHERE len(clean_skills) > 0
),
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM (SELECT row_no, unnest(clean_skills) AS skill FROM lists)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pair_cnt, a.n AS a_cnt, b.n AS b_cnt,
       pair_cnt / a.n AS confidence_ab, pair_cnt / b.n AS confidence_ba,
       pair_cnt * (SELECT count(*) FROM lists) / (a.n * b.n) AS lift
FROM mentions a JOIN mentions b ON a.row_no = b.row_no AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
HAVING pair_cnt >= 5
