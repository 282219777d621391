SELECT * FROM counts WHERE window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
