SELECT file_name, count(*) AS line_count, count(*) - count(ts_s) AS invalid_lines,
       min(line_no) FILTER (ts_s IS NULL) AS first_invalid_line,
       count(*) FILTER (lag_s > 0) AS out_of_order_lines, coalesce(max(lag_s), 0) AS max_lag_s
FROM (
    SELECT *, max(ts_s) OVER (PARTITION BY file_name ORDER BY line_no) - ts_s AS lag_s
    FROM action_lines LEFT JOIN file_events USING (file_name, line_no)
)
GROUP BY file_name
