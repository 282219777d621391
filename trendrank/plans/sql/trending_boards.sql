WITH boards AS (
    SELECT board_id, coalesce(key_field, 'item_id') AS key_field, coalesce(behavior, 'pv') AS behavior,
           coalesce(size_s, 3600) AS size_s, coalesce(slide_s, 300) AS slide_s, coalesce(top_n, 5) AS top_n
    FROM board_settings
),
starts AS (
    SELECT board_id, top_n, ts_s, size_s,
           CASE key_field WHEN 'item_id' THEN item_id WHEN 'user_id' THEN user_id
                          WHEN 'category_id' THEN category_id END AS key_value,
           (ts_s // slide_s - unnest(range(size_s // slide_s + 1))) * slide_s AS start_s
    FROM shop_actions JOIN boards USING (behavior)
    WHERE top_n >= 1 AND slide_s BETWEEN 60 AND size_s AND size_s <= 86400
)
SELECT board_id, window_end_ms, key_value, cnt,
       row_number() OVER (PARTITION BY board_id, window_end_ms ORDER BY cnt DESC, key_value) AS row_num
FROM (
    SELECT board_id, top_n, (start_s + size_s) * 1000 AS window_end_ms, key_value, count(*) AS cnt
    FROM starts
    WHERE key_value IS NOT NULL AND ts_s < start_s + size_s
    GROUP BY ALL
)
QUALIFY row_num <= top_n
