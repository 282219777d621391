SELECT action_id, item_id, ts_s, watermark_s, count(*) AS windows_missed
FROM windowed_views JOIN watermarks USING (received_at)
WHERE window_end_ms <= watermark_s * 1000
GROUP BY ALL
