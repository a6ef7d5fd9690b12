SELECT * FROM gold_rows
