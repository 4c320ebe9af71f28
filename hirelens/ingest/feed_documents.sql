SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
FROM (SELECT DISTINCT * FROM vacancy_feed)
