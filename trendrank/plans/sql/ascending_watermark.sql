SELECT epoch_us(received_at) AS received_us, max(ts_s) AS watermark_s, max(ts_s) - before_s AS advance_s
FROM shop_actions JOIN (SELECT received_at, watermark_s AS before_s FROM watermarks) USING (received_at)
WHERE ts_s > coalesce(before_s, -1)
GROUP BY received_at, before_s
