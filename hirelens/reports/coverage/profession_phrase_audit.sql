WITH titles AS (SELECT lower_name, count(*) AS n FROM ({{prepared_postings}}) GROUP BY ALL),
phrases AS (
    SELECT profession_id, unnest(['name', 'en_name']) AS field, unnest([name, en_name]) AS phrase FROM professions
),
counts AS (
    SELECT phrase,
           coalesce(sum(n) FILTER (contains(lower_name, phrase)), 0)::BIGINT AS matched_rows,
           coalesce(sum(n) FILTER (CASE WHEN contains(lower_name, phrase) THEN regexp_matches(
               ' ' || lower_name || ' ', '[^\pL\p{Nd}]' || regexp_escape(phrase) || '[^\pL\p{Nd}]') END), 0)::BIGINT
               AS whole_word_rows,
           coalesce(sum(n) FILTER (contains(lower_name, trim(replace(lower(phrase), '-', ' '), ' '))), 0)::BIGINT
               AS repaired_rows
    FROM (SELECT DISTINCT phrase FROM phrases WHERE trim(phrase, ' ') <> '') LEFT JOIN titles ON true
    GROUP BY phrase
)
SELECT profession_id, field, p.phrase,
       CASE WHEN p.phrase IS NULL THEN 'missing'
            WHEN trim(p.phrase, ' ') = '' THEN 'blank'
            WHEN replace(lower(p.phrase), '-', ' ') <> p.phrase THEN 'unmatchable'
            WHEN trim(p.phrase, ' ') <> p.phrase THEN 'padded'
            WHEN EXISTS (SELECT 1 FROM phrases o WHERE o.phrase = p.phrase AND o.profession_id <> p.profession_id)
                THEN 'shared'
            ELSE 'ok' END AS issue,
       matched_rows, whole_word_rows, repaired_rows
FROM phrases p LEFT JOIN counts ON counts.phrase = p.phrase
