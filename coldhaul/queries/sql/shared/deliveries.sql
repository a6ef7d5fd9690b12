SELECT DISTINCT * FROM entregas
