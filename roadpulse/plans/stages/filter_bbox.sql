SELECT * FROM {{points}} WHERE lat BETWEEN 36 AND 55 AND lon BETWEEN -5 AND 20
