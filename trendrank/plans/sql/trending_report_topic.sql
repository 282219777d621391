WITH consumed AS (SELECT * FROM message_events WHERE topic = 'shop-actions'),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
    FROM (
        SELECT item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt
        FROM consumed, range(1, 13) AS slides(i)
        WHERE behavior = 'pv'
        GROUP BY ALL
    )
)
SELECT window_end_ms,
       '========' || chr(10) || '窗口结束时间：' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || (row_num - 1) || ',商品id:' || item_id || ',商品count：' || cnt || chr(10), '' ORDER BY row_num)
       AS report
FROM placed
WHERE row_num <= 5 AND window_end_ms < (SELECT max(ts_s) * 1000 FROM consumed)
GROUP BY window_end_ms
