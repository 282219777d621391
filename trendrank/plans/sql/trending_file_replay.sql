WITH watermarked AS (
    SELECT *, max(ts_s) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark_s
    FROM file_events
),
in_time AS (
    SELECT file_name, item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt
    FROM watermarked, range(1, 13) AS slides(i)
    WHERE behavior = 'pv' AND (watermark_s IS NULL OR window_end_ms > watermark_s * 1000)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY file_name, window_end_ms ORDER BY cnt DESC, item_id) AS row_num
FROM in_time
QUALIFY row_num <= 5
