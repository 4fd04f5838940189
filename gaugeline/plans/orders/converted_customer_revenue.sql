SELECT c_id, c_name, count(*) AS n_orders, count(*) - count(base_amount) AS n_unconverted,
    sum(base_amount) AS base_revenue
FROM rated_orders WHERE c_country = 'FRANCE' GROUP BY ALL
