SELECT * FROM thresholds
