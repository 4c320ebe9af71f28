WITH matches AS ({{history_matches}}) {{metrics_of_matches}}
