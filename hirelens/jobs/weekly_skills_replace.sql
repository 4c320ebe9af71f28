SELECT * FROM skills_mart WHERE dt <> DATE '2024-06-03'
UNION ALL
SELECT * FROM ({{weekly_skills}})
