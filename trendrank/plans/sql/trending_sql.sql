SELECT * FROM file_ranked WHERE row_num <= 5
