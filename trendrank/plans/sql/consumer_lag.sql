SELECT c.*, count(DISTINCT m.msg_offset) AS unread_messages, epoch_us(min(m.appended_at)) // 1000 AS oldest_unread_ms
FROM latest_commits AS c
LEFT JOIN action_messages AS m
       ON m.topic = c.topic AND m.partition_no = c.partition_no AND m.msg_offset >= c.next_offset
GROUP BY ALL
