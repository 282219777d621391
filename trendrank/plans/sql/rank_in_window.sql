SELECT * FROM ranked
