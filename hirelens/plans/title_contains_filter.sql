SELECT * FROM ({{title_normalize}}) WHERE contains(lower_name, 'аналитик') OR contains(lower_name, 'analyst')
