SELECT date_trunc('hour', vacancy_feed.received_at) AS hour_start, count(*) AS delivery_cnt,
       count(DISTINCT line_id) AS line_cnt,
       count(DISTINCT line_id) FILTER (doc IS NULL) AS broken_cnt,
       count(DISTINCT line_id) FILTER (doc IS NOT NULL AND (doc ->> 'vacancy_id') IS NULL) AS no_id_cnt
FROM vacancy_feed JOIN ({{feed_documents}}) USING (line_id)
GROUP BY ALL
