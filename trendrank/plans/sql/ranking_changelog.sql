WITH arrivals AS (
    SELECT item_id, window_end_ms, (epoch_us(received_at) // 3600000000 + 1) * 3600000 AS known_ms, count(*) AS cnt
    FROM windowed_views
    GROUP BY ALL
),
-- A window's snapshots can differ only across a refresh that brought it a view.
sides AS (
    SELECT DISTINCT window_end_ms, known_ms AS snapshot_ms, is_add FROM arrivals, (VALUES (false), (true)) AS v(is_add)
),
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ms, is_add, window_end_ms ORDER BY cnt DESC, item_id) AS row_num
    FROM (
        SELECT snapshot_ms, is_add, item_id, window_end_ms, CAST(sum(cnt) AS BIGINT) AS cnt
        FROM sides JOIN arrivals USING (window_end_ms)
        WHERE known_ms <= snapshot_ms - if(is_add, 0, 3600000)
        GROUP BY ALL
    )
    QUALIFY row_num <= 5
)
SELECT * FROM snapshots QUALIFY count(*) OVER (PARTITION BY snapshot_ms, item_id, window_end_ms, cnt, row_num) = 1
