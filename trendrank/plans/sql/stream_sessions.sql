WITH marked AS (
    SELECT *, coalesce(ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) > 1800, true) AS opens
    FROM page_views
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(ts_s) AS start_ts_s, max(ts_s) AS end_ts_s, count(*) AS view_count,
       count(DISTINCT item_id) AS viewed_items
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts_s) AS session_no FROM marked)
GROUP BY user_id, session_no
