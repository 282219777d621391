WITH shown AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY n DESC) AS place
    FROM (SELECT item_id, ts_s // 300 * 300000 AS window_end_ms, count(*) AS n FROM page_views GROUP BY ALL)
)
SELECT window_end_ms, CAST(coalesce(sum(n), 0) AS BIGINT) AS next_views,
       CAST(coalesce(sum(n) FILTER (row_num IS NOT NULL), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(n) FILTER (place <= 5), 0) AS BIGINT) AS best_hits, hits / nullif(next_views, 0) AS hit_rate
FROM (SELECT DISTINCT window_end_ms FROM counts)
LEFT JOIN (shown LEFT JOIN top_five USING (item_id, window_end_ms)) USING (window_end_ms)
GROUP BY window_end_ms
