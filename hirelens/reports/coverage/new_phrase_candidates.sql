WITH worded AS (SELECT covered, regexp_extract_all(lower_name, '\pL+') AS words FROM ({{covered_postings}})),
candidates AS (
    SELECT covered,
           unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase
    FROM worded
),
counts AS (
    SELECT phrase, count(*) FILTER (NOT covered) AS unmatched_rows, count(*) FILTER (covered) AS matched_rows
    FROM candidates
    GROUP BY phrase
)
SELECT row_number() OVER (ORDER BY unmatched_rows DESC, phrase)::INT AS rank, *
FROM counts
WHERE unmatched_rows > matched_rows
QUALIFY rank <= 200
