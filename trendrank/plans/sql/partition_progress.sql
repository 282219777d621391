SELECT topic, partition_no, count(*) AS deliveries, count(DISTINCT msg_offset) AS message_count,
       count(DISTINCT msg_offset) FILTER (ts_s IS NULL) AS invalid_messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       max(ts_s) AS max_ts_s, max(max(ts_s)) OVER (PARTITION BY topic) - max(ts_s) AS behind_s
FROM action_messages LEFT JOIN message_events USING (topic, partition_no, msg_offset)
GROUP BY topic, partition_no
