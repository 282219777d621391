SELECT partition_no, msg_offset, line_text FROM message_lines WHERE topic = 'shop-actions'
