WITH counts AS (
    SELECT p.profession_id,
           (SELECT count(*) FROM vacancies v WHERE v.profession_id = p.profession_id) AS collected_rows,
           count(m.collected_for) AS matched_rows,
           count(m.profession_id) - count(m.collected_for) AS unlabelled_rows,
           count(*) FILTER (m.collected_for = p.profession_id) AS both_rows
    FROM professions p LEFT JOIN ({{matched_postings}}) m ON m.profession_id = p.profession_id
    GROUP BY p.profession_id
)
SELECT *, both_rows / nullif(matched_rows, 0) AS match_precision, both_rows / nullif(collected_rows, 0) AS match_recall
FROM counts
