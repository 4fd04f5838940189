SELECT * EXCLUDE (seq) FROM csv_orders QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
UNION ALL
SELECT * REPLACE (make_timestamp(epoch_us(ordered_at)) AS ordered_at)
FROM customer_orders ANTI JOIN csv_orders USING (order_id)
