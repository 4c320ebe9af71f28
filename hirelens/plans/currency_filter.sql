SELECT * FROM ({{salary_midpoint}}) WHERE salary_currency = 'RUR'
