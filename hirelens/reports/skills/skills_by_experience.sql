SELECT profession_id, skill,
       nullif(count(*) FILTER (experience = 'noExperience'), 0) AS no_experience_cnt,
       nullif(count(*) FILTER (experience = 'between1And3'), 0) AS between_1_and_3_cnt,
       nullif(count(*) FILTER (experience = 'between3And6'), 0) AS between_3_and_6_cnt,
       nullif(count(*) FILTER (experience = 'moreThan6'), 0) AS more_than_6_cnt,
       count(*) FILTER (experience IN ('between3And6', 'moreThan6')) / count(*) AS senior_share
FROM ({{matched_skills}})
WHERE experience IN ('noExperience', 'between1And3', 'between3And6', 'moreThan6')
GROUP BY ALL
HAVING count(*) >= 5
