SELECT *, EXISTS (
    SELECT 1 FROM professions
    WHERE contains(lower_name, nullif(name, '')) OR contains(lower_name, nullif(en_name, ''))
) AS covered
FROM ({{prepared_postings}})
WHERE lower_name IS NOT NULL
