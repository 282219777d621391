SELECT item_id, behavior, ts_s * 1000 AS event_ms FROM shop_actions
