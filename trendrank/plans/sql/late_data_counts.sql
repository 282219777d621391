SELECT item_id, window_end_ms, count(*) AS cnt
FROM windowed_views JOIN watermarks USING (received_at)
WHERE watermark_s IS NULL OR window_end_ms > watermark_s * 1000
GROUP BY ALL
