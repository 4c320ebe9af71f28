WITH RECURSIVE lineage(city_id, area_id) AS (
    SELECT area_id, area_id FROM areas
    UNION
    SELECT city_id, parent_id FROM lineage JOIN areas USING (area_id)
)
SELECT area_id, profession_id, areas.name, kind, count(*) AS row_cnt, avg(pay) AS avg_pay
FROM ({{matched_postings}}) JOIN lineage USING (city_id) JOIN areas USING (area_id)
GROUP BY ALL
