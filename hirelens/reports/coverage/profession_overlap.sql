WITH titles AS (SELECT lower_name, profession_id, count(*) AS n FROM ({{matched_postings}}) GROUP BY ALL),
sized AS (SELECT *, sum(n) OVER (PARTITION BY profession_id)::BIGINT AS total FROM titles)
SELECT a.profession_id AS profession_a, b.profession_id AS profession_b, sum(a.n)::BIGINT AS shared_rows,
       a.total AS rows_a, b.total AS rows_b, shared_rows / (a.total + b.total - shared_rows) AS jaccard
FROM sized a JOIN sized b ON a.lower_name = b.lower_name AND a.profession_id < b.profession_id
GROUP BY a.profession_id, b.profession_id, a.total, b.total
