SELECT topic_partition, topic_offset, rowtime, user_id, message FROM messages
