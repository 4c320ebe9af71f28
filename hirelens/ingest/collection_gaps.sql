WITH seen AS (
    SELECT city_id, dt FROM vacancies WHERE city_id IS NOT NULL AND dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-08'
),
calendar AS (
    SELECT city_id, count(*) AS city_rows,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-06-08', INTERVAL 1 DAY))::DATE AS dt
    FROM seen
    GROUP BY city_id
),
silent AS (
    SELECT *, dt - row_number() OVER (PARTITION BY city_id ORDER BY dt)::INT AS stretch
    FROM calendar ANTI JOIN seen USING (city_id, dt)
)
SELECT city_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*)::INT AS silent_days,
       count(*) * city_rows / (DATE '2024-06-09' - DATE '2024-01-01') AS expected_rows
FROM silent
GROUP BY city_id, city_rows, stretch
HAVING expected_rows >= 10
