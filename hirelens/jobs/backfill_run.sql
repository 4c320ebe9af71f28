WITH mart_rows AS (
    SELECT 'metrics' AS mart, profession_id, cnt, false AS added FROM metrics_mart
    UNION ALL SELECT 'skills', profession_id, cnt, false FROM skills_mart
    UNION ALL SELECT 'metrics', profession_id, cnt, true FROM ({{backfill_metrics}})
    UNION ALL SELECT 'skills', profession_id, cnt, true FROM ({{backfill_skills}})
)
SELECT mart, profession_id,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       coalesce(sum(cnt) FILTER (added), 0)::BIGINT AS cnt_added,
       count(added) AS rows_after
FROM (SELECT unnest(['metrics', 'skills']) AS mart, profession_id FROM professions)
LEFT JOIN mart_rows USING (mart, profession_id)
GROUP BY ALL
