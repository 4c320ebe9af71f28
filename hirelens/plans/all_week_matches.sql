SELECT * REPLACE (date_trunc('week', m.dt)::DATE + 7 AS dt) FROM ({{matched_postings}}) m WHERE m.dt IS NOT NULL
