WITH leaders AS (
    SELECT view_date, item_id
    FROM page_views
    GROUP BY view_date, item_id
    QUALIFY row_number() OVER (PARTITION BY view_date ORDER BY count(*) DESC, item_id) <= 5
),
viewed AS (SELECT DISTINCT view_date, user_id, item_id FROM page_views)
SELECT view_date, item_id, other_item_id, count(*) AS shared_viewers,
       row_number() OVER (PARTITION BY view_date, item_id ORDER BY shared_viewers DESC, other_item_id) AS row_num
FROM leaders
JOIN viewed USING (view_date, item_id)
JOIN (SELECT view_date, user_id, item_id AS other_item_id FROM viewed) USING (view_date, user_id)
WHERE other_item_id <> item_id
GROUP BY view_date, item_id, other_item_id
QUALIFY row_num <= 5
