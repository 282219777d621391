SELECT *, rank() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) AS place,
       count(*) OVER (PARTITION BY window_end_ms, cnt) AS tied_items
FROM counts
QUALIFY place <= 5
