SELECT item_id, window_end_ms, count(*) AS cnt, min(load_date) AS first_load, max(load_date) AS last_load
FROM (
    SELECT *, DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS load_date
    FROM windowed_views
)
GROUP BY ALL
