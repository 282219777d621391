SELECT 'result' AS label, * FROM top_five
