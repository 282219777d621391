SELECT *, ts_s * 1000 AS event_ms FROM file_events
