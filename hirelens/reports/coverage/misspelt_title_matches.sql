WITH phrases AS (SELECT profession_id, unnest([name, en_name]) AS phrase FROM professions),
cuts AS (SELECT *, unnest(range(length(phrase) + 1)) AS i FROM phrases WHERE length(phrase) >= 6),
edits AS (
    SELECT profession_id, left(phrase, i) AS head, unnest(['.', '.', '']) AS gap,
           unnest([phrase[i + 1:], phrase[i + 2:], phrase[i + 2:]]) AS tail
    FROM cuts
)
SELECT DISTINCT lower_name, profession_id, row_cnt
FROM ({{unmatched_titles}}), edits
WHERE CASE WHEN contains(lower_name, head) AND contains(lower_name, tail)
           THEN regexp_matches(lower_name, '(?s)' || regexp_escape(head) || gap || regexp_escape(tail)) END
