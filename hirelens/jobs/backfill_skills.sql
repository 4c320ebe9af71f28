SELECT * EXCLUDE (rank) FROM ({{top_skills_backfill}})
