WITH used AS (
    SELECT profession_id, dt, name, en_name
    FROM profession_versions
    JOIN (SELECT unnest(generate_series(DATE '2024-01-08', DATE '2024-06-03', INTERVAL 7 DAY))::DATE AS dt)
        ON valid_from <= dt AND dt < valid_to
    QUALIFY version_id = max(version_id) OVER (PARTITION BY profession_id, dt)
),
redone AS (
    SELECT profession_id, dt, unnest([false, true]) AS is_after,
           unnest([used.name, listed.name]) AS name, unnest([used.en_name, listed.en_name]) AS en_name
    FROM used JOIN professions listed USING (profession_id)
    WHERE used.name IS DISTINCT FROM listed.name OR used.en_name IS DISTINCT FROM listed.en_name
),
found AS (
    SELECT r.is_after, r.profession_id, r.dt, v.city_id, v.vacancy_id, v.salary_currency, v.skills
    FROM ({{prepared_postings}}) v
    JOIN redone r ON r.dt = date_trunc('week', v.dt)::DATE + 7
    WHERE contains(v.lower_name, r.name) OR contains(v.lower_name, r.en_name)
),
counts AS (
    SELECT 'metrics' AS mart, is_after, profession_id, dt, city_id, NULL::VARCHAR AS skill, count(vacancy_id) AS cnt
    FROM found
    WHERE city_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(salary_currency = 'RUR')
    UNION ALL
    SELECT 'skills', *
    FROM (
        SELECT is_after, profession_id, dt, city_id, skill, count(*) AS cnt
        FROM (SELECT *, unnest(skills) AS skill FROM found)
        GROUP BY ALL
    )
    QUALIFY 50 >= row_number() OVER (
        PARTITION BY is_after, profession_id, dt ORDER BY cnt DESC, city_id NULLS FIRST, skill NULLS FIRST
    )
)
SELECT mart, profession_id, dt, city_id, skill,
       max(cnt) FILTER (NOT is_after) AS cnt_before, max(cnt) FILTER (is_after) AS cnt_after
FROM counts
GROUP BY ALL
