SELECT * EXCLUDE (repeats), sum(repeats) OVER same_key::BIGINT AS copies, count(*) OVER same_key > 1 AS conflicting
FROM (SELECT *, count(*) AS repeats FROM metrics_mart GROUP BY ALL)
WINDOW same_key AS (PARTITION BY city_id, profession_id, dt)
QUALIFY row_number() OVER (
    same_key ORDER BY cnt DESC, no_experience_cnt DESC, between_1_and_3_cnt DESC, between_3_and_6_cnt DESC,
        more_than_6_cnt DESC, avg_salary DESC, no_experience_avg_salary DESC, between_1_and_3_avg_salary DESC,
        between_3_and_6_avg_salary DESC, more_than_6_avg_salary DESC, flexible_schedule_cnt DESC,
        remote_schedule_cnt DESC, full_day_schedule_cnt DESC, shift_schedule_cnt DESC, fly_in_fly_out_schedule_cnt DESC
) = 1
