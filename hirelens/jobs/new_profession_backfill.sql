SELECT * FROM ({{backfill_metrics}}) WHERE profession_id NOT IN (SELECT profession_id FROM metrics_mart)
