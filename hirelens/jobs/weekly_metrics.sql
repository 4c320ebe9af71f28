WITH matches AS ({{week_matches}}) {{metrics_of_matches}}
