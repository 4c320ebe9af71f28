WITH lines AS (
    SELECT *, CASE WHEN (doc ->> 'schedule') IS NULL THEN '$.shedule' ELSE '$.schedule' END AS schedule_path
    FROM ({{feed_documents}})
),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN (doc ->> 'vacancy_id') IS NULL THEN 'no_id'
        WHEN list_bool_or([json_type(doc, p) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                           OR ((doc ->> p) IS NOT NULL AND try_cast(doc ->> p AS BIGINT) IS NULL)
                           FOR p IN ['$.vacancy_id', '$.city_id', '$.profession_id']])
          OR list_bool_or([json_type(doc, p) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                           FOR p IN ['$.salary_from', '$.salary_to']])
          OR list_bool_or([json_type(doc, p) NOT IN ('NULL', 'VARCHAR')
                           FOR p IN ['$.profession', '$.salary_currency', '$.experience', schedule_path, '$.dt']])
          OR json_type(doc, '$.skills') NOT IN ('NULL', 'ARRAY')
          OR list_bool_or([t NOT IN ('NULL', 'VARCHAR') FOR t IN json_type(doc, '$.skills[*]')])
          OR (doc ->> 'dt') IS DISTINCT FROM strftime(try_strptime(doc ->> 'dt', '%Y-%m-%d'), '%Y-%m-%d')
        THEN 'bad_field' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN doc END AS posting
    FROM lines
)
SELECT line_id, reject_reason,
       (posting ->> 'vacancy_id')::BIGINT AS vacancy_id,
       (posting ->> 'city_id')::BIGINT AS city_id,
       (posting ->> 'profession_id')::BIGINT AS profession_id,
       posting ->> 'profession' AS profession,
       posting ->> 'salary_currency' AS salary_currency,
       (posting ->> 'salary_from')::DOUBLE AS salary_from,
       (posting ->> 'salary_to')::DOUBLE AS salary_to,
       posting ->> 'experience' AS experience,
       posting ->> schedule_path AS schedule,
       (posting -> 'skills')::VARCHAR[] AS skills,
       (posting ->> 'dt')::DATE AS dt
FROM judged
