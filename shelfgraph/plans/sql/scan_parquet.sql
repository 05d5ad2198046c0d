SELECT customer_id, customer_name, email_id, product_name, unit_price, product_in_avg_expiry_file,
       avg_expiry_days, purchase_date, expected_expiry_date, expiry_date, expected_price, quantity,
       percentage_consumed, buying_customer_id, selling_date
FROM purchases
