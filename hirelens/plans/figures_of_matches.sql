-- Every figure of every group in the enclosing statement's `matches`.
SELECT city_id, profession_id, dt,
       count(vacancy_id) AS cnt,
       nullif(count(*) FILTER (experience = 'noExperience'), 0) AS no_experience_cnt,
       nullif(count(*) FILTER (experience = 'between1And3'), 0) AS between_1_and_3_cnt,
       nullif(count(*) FILTER (experience = 'between3And6'), 0) AS between_3_and_6_cnt,
       nullif(count(*) FILTER (experience = 'moreThan6'), 0) AS more_than_6_cnt,
       -- Casting through text takes a half upwards as the number is printed, not as it is stored in binary.
       avg(salary)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS avg_salary,
       avg(rur) FILTER (experience = 'noExperience')::VARCHAR::DECIMAL(38, 2)::DOUBLE AS no_experience_avg_salary,
       avg(rur) FILTER (experience = 'between1And3')::VARCHAR::DECIMAL(38, 2)::DOUBLE AS between_1_and_3_avg_salary,
       avg(rur) FILTER (experience = 'between3And6')::VARCHAR::DECIMAL(38, 2)::DOUBLE AS between_3_and_6_avg_salary,
       avg(rur) FILTER (experience = 'moreThan6')::VARCHAR::DECIMAL(38, 2)::DOUBLE AS more_than_6_avg_salary,
       nullif(count(*) FILTER (schedule = 'flexible'), 0) AS flexible_schedule_cnt,
       nullif(count(*) FILTER (schedule = 'remote'), 0) AS remote_schedule_cnt,
       nullif(count(*) FILTER (schedule = 'fullDay'), 0) AS full_day_schedule_cnt,
       nullif(count(*) FILTER (schedule = 'shift'), 0) AS shift_schedule_cnt,
       nullif(count(*) FILTER (schedule = 'flyInFlyOut'), 0) AS fly_in_fly_out_schedule_cnt,
       bool_or(salary_currency = 'RUR') AS has_rur
FROM (SELECT *, CASE WHEN salary_currency = 'RUR' THEN salary END AS rur FROM matches)
GROUP BY city_id, profession_id, dt
