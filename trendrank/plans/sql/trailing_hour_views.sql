SELECT action_id, item_id, ts_s,
       count(*) OVER (PARTITION BY item_id ORDER BY ts_s RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS hour_cnt
FROM page_views
