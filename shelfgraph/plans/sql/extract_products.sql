SELECT DISTINCT product_name AS product_id, unit_price, product_in_avg_expiry_file AS category, avg_expiry_days
FROM purchases
