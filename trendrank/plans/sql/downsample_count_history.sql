SELECT item_id, ts_s // period_s * period_s * 1000 AS period_start_ms, CAST(period_s AS BIGINT) AS period_s,
       count(*) AS cnt
FROM (
    SELECT *,
           CASE WHEN view_date < DATE '2025-10-25' THEN 86400 WHEN view_date < DATE '2025-10-28' THEN 3600 ELSE 300 END
           AS period_s
    FROM page_views
)
GROUP BY ALL
