WITH unread AS (
    SELECT * FROM message_events JOIN latest_commits USING (topic, partition_no)
    WHERE topic = 'shop-actions' AND group_name = 'consumer-group' AND msg_offset >= next_offset
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
    FROM (
        SELECT item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt
        FROM unread, range(1, 13) AS slides(i)
        WHERE behavior = 'pv'
        GROUP BY ALL
    )
)
SELECT * FROM placed WHERE row_num <= 5 AND window_end_ms <= (SELECT max(ts_s) * 1000 FROM unread)
