SELECT user_id, date_trunc('minute', rowtime) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS n_records, count(*) - count(message) AS n_without_message
FROM messages WHERE user_id IS NOT NULL AND rowtime IS NOT NULL GROUP BY ALL
