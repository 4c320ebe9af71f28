SELECT loaded_at::DATE AS load_date,
       coalesce(nullif(concat_ws(',',
           CASE WHEN vacancy_id IS NULL THEN 'no_id' END,
           CASE WHEN city_id IS NULL THEN 'no_city' END,
           CASE WHEN profession IS NULL OR trim(profession, ' ') = '' THEN 'no_title' END,
           CASE WHEN dt IS NULL OR dt < DATE '2000-01-01' OR dt > loaded_at::DATE THEN 'bad_date' END,
           CASE WHEN coalesce(experience, '') NOT IN ('noExperience', 'between1And3', 'between3And6', 'moreThan6')
                THEN 'bad_experience' END,
           CASE WHEN coalesce(schedule, '') NOT IN ('flexible', 'remote', 'fullDay', 'shift', 'flyInFlyOut')
                THEN 'bad_schedule' END,
           CASE WHEN least(salary_from, salary_to) <= 0 OR salary_from > salary_to THEN 'bad_salary' END,
           CASE WHEN salary_currency IS NULL AND (salary_from IS NOT NULL OR salary_to IS NOT NULL)
                THEN 'no_currency' END
       ), ''), 'ok') AS reasons,
       count(*) AS row_cnt
FROM vacancies
GROUP BY ALL
