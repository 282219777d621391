SELECT window_end_ms,
       '========' || chr(10) || '窗口结束时间：' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || (row_num - 1) || ',商品id:' || item_id || ',商品count：' || cnt || chr(10), '' ORDER BY row_num)
       AS report
FROM ranked
WHERE row_num <= 5
GROUP BY window_end_ms
