WITH RECURSIVE audiences AS (SELECT item_id, count(DISTINCT user_id) AS viewers FROM page_views GROUP BY item_id),
switches AS (
    SELECT src, dst, count(DISTINCT user_id) AS users
    FROM (SELECT * FROM steps UNION ALL SELECT user_id, dst, src FROM steps)
    GROUP BY src, dst
),
links AS (
    SELECT src, dst
    FROM switches JOIN audiences AS a ON a.item_id = src JOIN audiences AS b ON b.item_id = dst
    WHERE users >= 2 AND 10 * users >= greatest(a.viewers, b.viewers)
),
-- The least item of a group has no lesser neighbour, so only such items need to be followed.
reached AS (
    (SELECT src AS item_id, src AS origin FROM links GROUP BY src HAVING src < min(dst))
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = item_id WHERE dst > origin
)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY item_id
