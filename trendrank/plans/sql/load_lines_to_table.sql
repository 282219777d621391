SELECT DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS event_date, behavior, count(*) AS event_count,
       count(DISTINCT file_name) AS file_count, min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s
FROM file_events
GROUP BY ALL
