WITH crawlers AS (
    SELECT DISTINCT user_id, true AS removed FROM page_views GROUP BY user_id, ts_s // 3600 HAVING count(*) > 60
)
SELECT item_id, window_end_ms, count(*) - count(removed) AS cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num,
       count(removed) AS removed_cnt
FROM windowed_views LEFT JOIN crawlers USING (user_id)
GROUP BY item_id, window_end_ms
HAVING cnt > 0
QUALIFY row_num <= 5
