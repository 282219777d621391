SELECT item_id, count(*) FILTER (behavior = 'pv') AS view_count, count(*) FILTER (behavior = 'fav') AS fav_count,
       count(*) FILTER (behavior = 'cart') AS cart_count, count(*) FILTER (behavior = 'buy') AS buy_count,
       max(ts_s) AS last_ts_s,
       first(category_id ORDER BY ts_s DESC, action_id DESC) FILTER (category_id IS NOT NULL) AS category_id
FROM shop_actions
WHERE item_id IS NOT NULL AND ts_s IS NOT NULL
GROUP BY item_id
