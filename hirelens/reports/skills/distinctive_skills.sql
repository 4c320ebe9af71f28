WITH taken AS (SELECT * FROM ({{prepared_postings}}) WHERE len(clean_skills) > 0),
market AS (SELECT skill, count(*) AS market_rows FROM (SELECT unnest(clean_skills) AS skill FROM taken) GROUP BY ALL),
sizes AS (SELECT profession_id, count(*) AS size FROM ({{matched_postings}}) WHERE len(clean_skills) > 0 GROUP BY ALL),
counts AS (SELECT profession_id, skill, count(*) AS row_cnt FROM ({{matched_skills}}) GROUP BY ALL)
SELECT profession_id, skill,
       row_number() OVER (
           PARTITION BY profession_id ORDER BY row_cnt / market_rows DESC, row_cnt DESC, skill
       )::INT AS rank,
       row_cnt, row_cnt / size AS share, row_cnt / size / (market_rows / (SELECT count(*) FROM taken)) AS lift
FROM counts JOIN sizes USING (profession_id) JOIN market USING (skill)
WHERE row_cnt >= 3 AND 100 * row_cnt >= size
QUALIFY rank <= 20
