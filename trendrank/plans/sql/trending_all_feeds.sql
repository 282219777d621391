WITH both_feeds AS (
    SELECT item_id, behavior, ts_s, true AS from_file FROM file_events
    UNION ALL
    SELECT item_id, behavior, ts_s, false FROM message_events WHERE topic = 'shop-actions'
)
SELECT item_id, window_end_ms, cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num,
       file_cnt, cnt - file_cnt AS topic_cnt
FROM (
    SELECT item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt,
           count(*) FILTER (from_file) AS file_cnt
    FROM both_feeds, range(1, 13) AS slides(i)
    WHERE behavior = 'pv'
    GROUP BY ALL
)
QUALIFY row_num <= 5
