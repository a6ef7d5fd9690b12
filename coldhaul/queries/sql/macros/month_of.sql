CAST(date_trunc('month', $1) AS DATE)
