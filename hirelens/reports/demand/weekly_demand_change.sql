WITH weeks AS (
    SELECT profession_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-05-27', INTERVAL 7 DAY))::DATE AS week_start
    FROM professions
),
ranked AS (
    SELECT profession_id, week_start, count(DISTINCT vacancy_id) AS posting_cnt,
           rank() OVER (PARTITION BY week_start ORDER BY count(DISTINCT vacancy_id) DESC)::INT AS demand_rank
    FROM weeks
    LEFT JOIN (SELECT *, date_trunc('week', dt)::DATE AS week_start FROM ({{matched_postings}}))
    USING (profession_id, week_start)
    GROUP BY profession_id, week_start
)
SELECT profession_id, week_start, posting_cnt, lag(posting_cnt) OVER series AS previous_cnt,
       posting_cnt / nullif(previous_cnt, 0) - 1 AS growth, demand_rank,
       lag(demand_rank) OVER series - demand_rank AS rank_gain
FROM ranked
WINDOW series AS (PARTITION BY profession_id ORDER BY week_start)
