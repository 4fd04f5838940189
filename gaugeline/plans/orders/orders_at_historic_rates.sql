SELECT order_id, currency, r_rate, r_proctime, base_amount
FROM rated_orders WHERE r_rate IS NOT NULL
