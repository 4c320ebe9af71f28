WITH counts AS (SELECT profession_id, dt, count(*) AS n FROM ({{matched_postings}}) GROUP BY ALL),
days AS (
    SELECT profession_id, unnest(generate_series(DATE '2024-01-29', DATE '2024-06-02', INTERVAL 1 DAY))::DATE AS dt
    FROM professions
),
compared AS (
    SELECT d.profession_id, d.dt, coalesce(sum(n) FILTER (c.dt = d.dt), 0)::BIGINT AS row_cnt,
           coalesce(sum(n) FILTER (d.dt - c.dt IN (7, 14, 21, 28)), 0) / 4 AS baseline
    FROM days d JOIN counts c USING (profession_id)
    GROUP BY d.profession_id, d.dt
)
SELECT *, CASE WHEN row_cnt >= 10 AND row_cnt > 2 * baseline THEN 'spike'
               WHEN baseline >= 10 AND baseline > 2 * row_cnt THEN 'drop' END AS kind
FROM compared
WHERE kind IS NOT NULL
