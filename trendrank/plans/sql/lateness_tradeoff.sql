WITH delays AS (SELECT CAST(unnest([0, 10, 60, 300, 1800, 7200, 86400]) AS BIGINT) AS delay_s),
fates AS (
    SELECT delay_s, action_id, item_id, window_end_ms,
           coalesce(window_end_ms // 1000 + delay_s <= watermark_s, false) AS is_lost
    FROM windowed_views JOIN watermarks USING (received_at), delays
),
losses AS (SELECT delay_s, action_id, count(*) AS missed FROM fates WHERE is_lost GROUP BY ALL),
kept AS (
    SELECT delay_s, window_end_ms, item_id,
           row_number() OVER (PARTITION BY delay_s, window_end_ms ORDER BY count(*) DESC, item_id) AS row_num
    FROM fates
    WHERE NOT is_lost
    GROUP BY delay_s, window_end_ms, item_id
    QUALIFY row_num <= 5
),
changed AS (SELECT delay_s, window_end_ms, item_id, row_num FROM top_five, delays EXCEPT SELECT * FROM kept)
SELECT delay_s, count(missed) AS views_hit, count(*) FILTER (missed = 12) AS views_lost,
       CAST(coalesce(sum(missed), 0) AS BIGINT) AS counts_lost,
       (SELECT count(DISTINCT window_end_ms) FROM changed WHERE changed.delay_s = delays.delay_s) AS windows_changed
FROM delays LEFT JOIN losses USING (delay_s)
GROUP BY delay_s
