SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY cnt DESC, item_id) AS row_num,
       cnt / sum(cnt) OVER (PARTITION BY local_date) AS view_share
FROM (
    SELECT CAST(timezone('Europe/Berlin', to_timestamp(ts_s)) AS DATE) AS local_date, item_id, count(*) AS cnt
    FROM page_views
    GROUP BY ALL
)
QUALIFY row_num <= 5
