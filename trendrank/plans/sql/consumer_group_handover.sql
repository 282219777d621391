WITH seen AS (
    SELECT DISTINCT partition_no, msg_offset, epoch_ms(appended_at) < 1761609600000 AS by_first
    FROM action_messages
    WHERE topic = 'shop-actions'
),
ends AS (
    SELECT partition_no, max(msg_offset + 1) FILTER (by_first) AS first_end, max(msg_offset + 1) AS second_end
    FROM seen
    GROUP BY partition_no
),
positions AS (
    SELECT partition_no, coalesce(next_offset, first_end) AS at_first,
           coalesce(greatest(next_offset, first_end), second_end) AS in_between, second_end AS at_last
    FROM ends LEFT JOIN (FROM latest_commits WHERE topic = 'shop-actions' AND group_name = 'consumer-group')
        USING (partition_no)
)
SELECT partition_no, msg_offset, if(msg_offset < in_between, 1, 2) AS run_no,
       if(run_no = 1, at_first, in_between) AS start_offset, if(run_no = 1, in_between, at_last) AS committed_offset,
       line_text
FROM seen JOIN positions USING (partition_no) JOIN message_lines USING (partition_no, msg_offset)
WHERE topic = 'shop-actions' AND (msg_offset >= in_between OR by_first AND msg_offset >= at_first)
