WITH archived AS (SELECT DISTINCT * FROM vacancies)
SELECT * FROM (
    WITH vacancies AS (SELECT * FROM archived)
    SELECT 'skills' AS mart, * FROM ({{weekly_skills}})
    UNION ALL BY NAME
    SELECT 'metrics' AS mart, * FROM ({{weekly_metrics}})
)
