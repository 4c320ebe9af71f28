SELECT * REPLACE (dt_t AS dt) FROM ({{matched_postings}}) WHERE dt_t IS NOT NULL
