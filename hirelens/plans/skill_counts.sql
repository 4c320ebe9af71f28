WITH matches AS ({{week_matches}}) {{mentions_of_matches}}
