SELECT order_id, q.seq AS rate_seq, currency,
    CAST(floor(epoch_us(ordered_at) / 3600e6) + 1 AS BIGINT) * 3600000 AS window_end_ms, r_rate,
    CAST(CAST(revenue AS DECIMAL(38, 4)) * r_rate AS DECIMAL(38, 4)) AS base_amount
FROM customer_orders
JOIN (SELECT DISTINCT * FROM rate_history WHERE r_rate IS NOT NULL) q ON currency = r_currency
    AND floor(epoch_us(ordered_at) / 3600e6) = floor(epoch_us(r_proctime) / 3600e6)
