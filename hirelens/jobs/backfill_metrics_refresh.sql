SELECT history.*
FROM ({{backfill_metrics}}) history
SEMI JOIN (SELECT * FROM ({{history_matches}}) WHERE loaded_at >= TIMESTAMPTZ '2024-06-03 00:00:00+00') arrivals
USING (city_id, profession_id, dt)
