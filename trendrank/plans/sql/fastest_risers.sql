SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS row_num
FROM (
    SELECT c.*, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - prev_cnt AS gain
    FROM counts AS c LEFT JOIN counts AS p ON p.item_id = c.item_id AND p.window_end_ms = c.window_end_ms - 3600000
)
WHERE gain > 0
QUALIFY row_num <= 5
