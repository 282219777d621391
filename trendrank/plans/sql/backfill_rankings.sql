SELECT item_id, window_end_ms, count(*) AS cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num,
       CAST(epoch_ms(window_end_ms) AS DATE) BETWEEN DATE '2025-10-25' AND DATE '2025-10-26' AS backfilled
FROM windowed_views
WHERE backfilled OR epoch_us(received_at) < epoch_us(TIMESTAMP '2025-10-27')
GROUP BY item_id, window_end_ms
QUALIFY row_num <= 5
