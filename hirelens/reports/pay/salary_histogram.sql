WITH banded AS (
    SELECT profession_id, least(floor(pay / 10000), 50)::BIGINT * 10000 AS band_from, pay
    FROM ({{matched_postings}})
    WHERE pay IS NOT NULL
),
counts AS (
    SELECT profession_id, band_from, count(pay) AS pay_cnt
    FROM (SELECT *, unnest(generate_series(0, 500000, 10000)) AS band_from
          FROM (SELECT DISTINCT profession_id FROM banded))
    LEFT JOIN banded USING (profession_id, band_from)
    GROUP BY ALL
)
SELECT *, pay_cnt / sum(pay_cnt) OVER bands AS share,
       sum(pay_cnt) OVER (bands ORDER BY band_from) / sum(pay_cnt) OVER bands AS cumulative_share
FROM counts
WINDOW bands AS (PARTITION BY profession_id)
