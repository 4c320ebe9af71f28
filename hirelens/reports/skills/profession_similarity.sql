WITH counts AS (SELECT profession_id, skill, count(*) AS n FROM ({{matched_skills}}) GROUP BY ALL),
profiles AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY profession_id)) AS part FROM counts)
SELECT a.profession_id AS profession_a, b.profession_id AS profession_b, count(*) AS shared_skills,
       sum(a.part * b.part) AS cosine
FROM profiles a JOIN profiles b ON a.skill = b.skill AND a.profession_id < b.profession_id
GROUP BY ALL
