SELECT action_id, item_id, ts_s, window_end_ms - 3600000 AS window_start_ms, window_end_ms FROM windowed_views
