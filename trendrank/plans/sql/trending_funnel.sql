WITH first_views AS (
    SELECT item_id, window_end_ms, row_num, user_id, min(ts_s) AS viewed_at
    FROM top_five JOIN windowed_views USING (item_id, window_end_ms)
    GROUP BY ALL
)
SELECT v.item_id, window_end_ms, row_num, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (a.behavior = 'cart') AS cart_users,
       count(DISTINCT v.user_id) FILTER (a.behavior = 'buy') AS buy_users
FROM first_views AS v
LEFT JOIN (SELECT * FROM shop_actions WHERE behavior IN ('cart', 'buy')) AS a
       ON a.user_id = v.user_id AND a.item_id = v.item_id AND a.ts_s >= viewed_at AND a.ts_s < viewed_at + 86400
GROUP BY ALL
