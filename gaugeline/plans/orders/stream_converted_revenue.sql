SELECT c_country, count(*) AS n_orders, sum(base_amount) AS base_revenue
FROM rated_orders WHERE base_amount IS NOT NULL GROUP BY ALL
