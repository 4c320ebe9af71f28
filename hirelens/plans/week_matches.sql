SELECT * REPLACE (DATE '2024-06-03' AS dt)
FROM ({{matched_postings}}) m
WHERE m.dt BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
