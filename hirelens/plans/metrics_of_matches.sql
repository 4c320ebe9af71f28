SELECT * EXCLUDE (has_rur) FROM ({{figures_of_matches}}) WHERE has_rur AND city_id IS NOT NULL
