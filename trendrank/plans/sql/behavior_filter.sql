SELECT action_id, user_id, item_id, category_id, behavior, ts_s FROM page_views
