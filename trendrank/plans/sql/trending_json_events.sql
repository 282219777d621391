WITH payloads AS (
    SELECT CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS ts_s, TRY(json_extract(props, '$.k')) AS k
    FROM events
    WHERE event_type = 'view' AND ts IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
FROM (
    SELECT TRY_CAST(k AS BIGINT) AS item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt
    FROM payloads, range(1, 13) AS slides(i)
    WHERE json_type(k) IN ('BIGINT', 'UBIGINT') AND item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_num <= 5
