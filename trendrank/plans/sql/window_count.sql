SELECT * FROM counts
