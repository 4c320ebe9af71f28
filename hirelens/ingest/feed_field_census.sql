WITH objects AS (
    SELECT received_at::DATE AS received_date, line_id, doc, count(*) OVER (PARTITION BY received_at::DATE) AS day_lines
    FROM ({{feed_documents}})
    WHERE doc IS NOT NULL
),
fields AS (
    SELECT received_date, day_lines, entry.key AS field,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(doc) entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT received_date, field, json_type, count(*) AS line_cnt, count(*) / any_value(day_lines) AS share
FROM fields
GROUP BY ALL
