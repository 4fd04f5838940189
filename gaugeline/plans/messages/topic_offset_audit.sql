SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(DISTINCT topic_offset) AS n_records, count(*) - n_records AS n_redelivered,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS n_missing,
    count(*) FILTER (step > 1) AS n_gaps,
    count(DISTINCT topic_offset) FILTER (payload IS NULL) AS n_tombstones
FROM (
    SELECT *, topic_offset - lag(topic_offset) OVER w AS step
    FROM topic_records WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
GROUP BY topic_partition
