SELECT *, unnest(clean_skills) AS skill FROM ({{matched_postings}})
