WITH matches AS ({{all_week_matches}}) {{metrics_of_matches}}
