SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY score DESC, item_id) AS row_num
FROM (
    SELECT item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, CAST(sum(weight) AS BIGINT) AS score,
           count(*) FILTER (behavior = 'pv') AS view_count, count(*) FILTER (behavior = 'buy') AS buy_count
    FROM shop_actions
    JOIN (VALUES ('pv', 1), ('fav', 2), ('cart', 3), ('buy', 5)) AS weights(behavior, weight) USING (behavior),
         range(1, 13) AS slides(i)
    WHERE item_id IS NOT NULL AND ts_s IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_num <= 5
