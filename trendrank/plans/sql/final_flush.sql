SELECT * FROM top_five
