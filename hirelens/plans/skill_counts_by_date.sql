WITH matches AS ({{history_matches}}) {{mentions_of_matches}}
