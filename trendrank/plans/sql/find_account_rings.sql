WITH RECURSIVE marks AS (
    SELECT user_id, item_id, ts_s // 3600 AS hour_no, count(*) AS views, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT * FROM shop_actions UNION ALL SELECT * FROM referral_actions)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
    GROUP BY user_id, item_id, hour_no
    QUALIFY size >= 5
),
links AS (
    SELECT a.user_id AS src, b.user_id AS dst
    FROM marks AS a JOIN marks AS b USING (item_id, hour_no)
    WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
    HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
),
reached AS (
    (SELECT src AS user_id, src AS origin FROM links GROUP BY src HAVING src < min(dst))
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = user_id WHERE dst > origin
),
members AS (
    SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
    FROM reached
    GROUP BY user_id
),
pushed AS (
    SELECT ring_id, item_id AS top_item_id, CAST(sum(views) AS BIGINT) AS top_item_views
    FROM members JOIN marks USING (user_id)
    GROUP BY ring_id, item_id
    QUALIFY row_number() OVER (PARTITION BY ring_id ORDER BY top_item_views DESC, item_id) = 1
)
SELECT DISTINCT user_id, size AS mark_count, ring_id, ring_size, top_item_id, top_item_views
FROM members JOIN marks USING (user_id) JOIN pushed USING (ring_id)
