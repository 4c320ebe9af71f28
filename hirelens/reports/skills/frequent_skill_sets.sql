WITH RECURSIVE skills AS ({{posting_skills}}),
total AS (SELECT count(DISTINCT vacancy_id) AS n, greatest(10, n / 500) AS threshold FROM skills),
sets(skill_set, postings) AS (
    SELECT []::VARCHAR[], list(DISTINCT vacancy_id) FROM skills
    UNION ALL
    SELECT list_append(skill_set, skill), list(vacancy_id)
    FROM (SELECT skill_set, unnest(postings) AS vacancy_id FROM sets) JOIN skills USING (vacancy_id)
    WHERE skill > coalesce(skill_set[-1], '')
    GROUP BY skill_set, skill
    HAVING count(*) >= (SELECT threshold FROM total)
)
SELECT skill_set, len(skill_set)::INT AS set_size, len(postings) AS posting_cnt, len(postings) / n AS support
FROM sets, total
WHERE len(skill_set) >= 2
