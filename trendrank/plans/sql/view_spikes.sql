WITH hours AS (SELECT item_id, ts_s // 3600 * 3600000 AS hour_start_ms, count(*) AS cnt FROM page_views GROUP BY ALL),
history AS (
    SELECT h.*, coalesce(p.cnt, 0) AS past
    FROM (SELECT * FROM hours, range(1, 25) AS back(i) WHERE cnt >= 5) AS h
    LEFT JOIN hours AS p ON p.item_id = h.item_id AND p.hour_start_ms = h.hour_start_ms - i * 3600000
)
SELECT item_id, hour_start_ms, cnt, avg(past) AS mean_cnt, stddev_pop(past) AS sd_cnt
FROM history
GROUP BY item_id, hour_start_ms, cnt
HAVING 24 * cnt > sum(past)
   AND (24 * cnt - sum(past)) * (24 * cnt - sum(past)) > 9 * (24 * sum(past * past) - sum(past) * sum(past))
