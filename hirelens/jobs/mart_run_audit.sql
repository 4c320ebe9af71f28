WITH runs AS (
    SELECT profession_id, unnest(generate_series(DATE '2023-11-13', DATE '2024-06-03', INTERVAL 7 DAY))::DATE AS dt
    FROM professions
),
m AS (SELECT profession_id, dt, count(*) AS n, n - count(DISTINCT city_id) AS surplus
      FROM metrics_mart GROUP BY 1, 2),
s AS (SELECT profession_id, dt, count(*) AS n, n - count(DISTINCT (city_id, name)) AS surplus
      FROM skills_mart GROUP BY 1, 2)
SELECT profession_id, dt, coalesce(m.n, 0) AS metrics_rows, coalesce(s.n, 0) AS skills_rows,
       coalesce(m.surplus, 0) AS metrics_surplus, coalesce(s.surplus, 0) AS skills_surplus,
       CASE WHEN m.n IS NULL AND s.n IS NULL THEN 'missing'
            WHEN m.n IS NULL OR s.n IS NULL THEN 'partial'
            WHEN m.surplus + s.surplus > 0 THEN 'doubled'
            ELSE 'ok' END AS status
FROM runs LEFT JOIN m USING (profession_id, dt) LEFT JOIN s USING (profession_id, dt)
