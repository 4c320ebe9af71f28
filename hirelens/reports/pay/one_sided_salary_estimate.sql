WITH bounds AS (
    SELECT profession_id, experience, CASE WHEN salary_from > 0 THEN salary_from END AS low,
           CASE WHEN salary_to > 0 THEN salary_to END AS high
    FROM ({{matched_postings}})
    WHERE salary_currency = 'RUR' AND coalesce(low, high) IS NOT NULL
),
ratios AS (
    SELECT *, sum(high) FILTER (low IS NOT NULL) OVER peers / sum(low) FILTER (high IS NOT NULL) OVER peers AS ratio
    FROM bounds
    WINDOW peers AS (PARTITION BY profession_id, experience)
)
SELECT profession_id, experience, count(low + high) AS two_sided_cnt, count(*) - count(high) AS from_only_cnt,
       count(*) - count(low) AS to_only_cnt, any_value(ratio) AS range_ratio, avg((low + high) / 2) AS avg_two_sided,
       avg((coalesce(low, high / ratio) + coalesce(high, low * ratio)) / 2) AS avg_estimated
FROM ratios
GROUP BY ALL
