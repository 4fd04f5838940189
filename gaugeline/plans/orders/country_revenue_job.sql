SELECT c_id, c_name, sum(revenue)::DECIMAL(28, 4) AS rev_sum
FROM customer_orders WHERE c_country = 'FRANCE' GROUP BY ALL
