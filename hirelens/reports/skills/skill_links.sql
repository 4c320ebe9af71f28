WITH skills AS ({{posting_skills}})
SELECT x.skill AS a, y.skill AS b, count(*) AS weight
FROM skills x JOIN skills y ON x.vacancy_id = y.vacancy_id AND x.skill < y.skill
GROUP BY ALL
HAVING weight >= 5
