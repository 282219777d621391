SELECT * EXCLUDE (topic) FROM message_events WHERE topic = 'shop-actions'
