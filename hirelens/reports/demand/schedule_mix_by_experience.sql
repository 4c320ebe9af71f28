SELECT date_trunc('month', dt)::DATE AS month_start, profession_id, experience, count(*) AS row_cnt,
       count(*) FILTER (schedule = 'flexible') / count(*) AS flexible_share,
       count(*) FILTER (schedule = 'remote') / count(*) AS remote_share,
       count(*) FILTER (schedule = 'fullDay') / count(*) AS full_day_share,
       count(*) FILTER (schedule = 'shift') / count(*) AS shift_share,
       count(*) FILTER (schedule = 'flyInFlyOut') / count(*) AS fly_in_fly_out_share,
       count(*) FILTER (coalesce(schedule, '') NOT IN ('flexible', 'remote', 'fullDay', 'shift', 'flyInFlyOut'))
           / count(*) AS other_share
FROM ({{matched_postings}})
WHERE dt IS NOT NULL AND experience IN ('noExperience', 'between1And3', 'between3And6', 'moreThan6')
GROUP BY ALL
