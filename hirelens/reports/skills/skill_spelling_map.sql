WITH RECURSIVE counts AS (
    SELECT skill, count(*) AS row_cnt
    FROM (SELECT unnest(clean_skills) AS skill FROM ({{prepared_postings}}))
    GROUP BY ALL
),
long_skills AS (SELECT * FROM counts WHERE length(skill) >= 6),
deletions AS (
    SELECT skill, i, left(skill, i) || skill[i + 2:] AS rest
    FROM (SELECT skill, unnest(range(length(skill))) AS i FROM long_skills)
),
neighbours(skill, other) AS (
    SELECT a.skill, b.skill FROM deletions a JOIN deletions b USING (i, rest)
    UNION SELECT skill, rest FROM deletions
    UNION SELECT rest, skill FROM deletions
),
pointers AS (
    SELECT own.skill, first(other ORDER BY theirs.row_cnt DESC, other) AS target
    FROM neighbours JOIN long_skills own USING (skill) JOIN long_skills theirs ON theirs.skill = other
    WHERE theirs.row_cnt >= 3 * own.row_cnt
    GROUP BY own.skill
),
paths(skill, row_cnt, canonical, hops) AS (
    SELECT skill, row_cnt, skill, 0 FROM counts
    UNION ALL
    SELECT paths.skill, row_cnt, target, hops + 1 FROM paths JOIN pointers ON pointers.skill = canonical
)
SELECT * FROM paths WHERE canonical NOT IN (SELECT skill FROM pointers)
