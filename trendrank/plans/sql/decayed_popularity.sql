SELECT item_id, sum(if(age_s <= 2592000, pow(0.5, age_s / 21600), 0)) AS score, count(*) AS view_count
FROM (SELECT item_id, max(ts_s) OVER () - ts_s AS age_s FROM page_views)
GROUP BY item_id
