SELECT *,
       replace(lower(profession), '-', ' ') AS lower_name,
       (salary_from + salary_to) / 2 AS salary,
       CASE WHEN salary_currency = 'RUR' AND salary_from > 0 AND salary_to > 0
            THEN (salary_from + salary_to) / 2 END AS pay,
       list_sort(list_distinct([lower(trim(s, ' ')) FOR s IN skills IF trim(s, ' ') <> ''])) AS clean_skills
FROM vacancies
