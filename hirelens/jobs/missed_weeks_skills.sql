SELECT weeks.*
FROM ({{stream_weekly_skills}}) weeks ANTI JOIN skills_mart USING (profession_id, dt)
WHERE dt BETWEEN DATE '2024-01-08' AND DATE '2024-06-03'
