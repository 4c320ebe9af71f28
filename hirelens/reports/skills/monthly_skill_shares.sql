WITH taken AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, profession_id, clean_skills,
           count(*) OVER (PARTITION BY date_trunc('month', dt), profession_id) AS all_rows
    FROM ({{matched_postings}})
    WHERE dt IS NOT NULL AND len(clean_skills) > 0
)
SELECT month_start, profession_id, skill, count(*) AS row_cnt, count(*) / any_value(all_rows) AS share
FROM (SELECT *, unnest(clean_skills) AS skill FROM taken)
GROUP BY ALL
