SELECT DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS event_date,
       count(*) AS event_count, count(DISTINCT action_id) AS action_count,
       count(DISTINCT epoch_ms(received_at) // 3600000) AS load_count,
       min(ts_s) AS first_ts_s, max(ts_s) AS last_ts_s, (count(*) + 999999) // 1000000 AS file_count
FROM shop_actions
GROUP BY event_date
