SELECT * FROM upload_types
