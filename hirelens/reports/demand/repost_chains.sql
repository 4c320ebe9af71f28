WITH RECURSIVE usable AS (SELECT * FROM ({{prepared_postings}}) WHERE len(clean_skills) >= 3),
links AS (
    SELECT DISTINCT a.vacancy_id AS a, b.vacancy_id AS b
    FROM usable a JOIN usable b ON a.city_id = b.city_id AND a.clean_skills = b.clean_skills
    WHERE a.vacancy_id <> b.vacancy_id AND abs(a.dt - b.dt) <= 30
      AND (a.lower_name = b.lower_name
           OR (a.salary_currency = b.salary_currency AND a.salary_from = b.salary_from AND a.salary_to = b.salary_to))
),
reach(vacancy_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT vacancy_id, b FROM reach JOIN links ON a = other
)
SELECT vacancy_id, min(other) AS chain_id, count(*) AS chain_size FROM reach GROUP BY vacancy_id
