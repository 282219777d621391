SELECT action_id, ts_s * 1000 AS event_ms, epoch_us(received_at) // 1000 AS received_ms
FROM shop_actions
WHERE ts_s IS NOT NULL
