SELECT * EXCLUDE (seq) FROM csv_orders
