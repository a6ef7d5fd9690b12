SELECT * FROM payloads WHERE critical AND complete
