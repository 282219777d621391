SELECT CASE grouping(view_date, category_id, item_id)
           WHEN 0 THEN 'item' WHEN 1 THEN 'category' WHEN 3 THEN 'day' ELSE 'all'
       END AS grain,
       view_date, category_id, item_id, count(*) AS view_count, count(DISTINCT user_id) AS viewers
FROM page_views
GROUP BY ROLLUP (view_date, category_id, item_id)
HAVING count(*) > 0
