SELECT DISTINCT customer_id || '_' || product_name || '_' || strftime(purchase_date, '%Y-%m-%d') AS transaction_id,
       purchase_date, expected_expiry_date, expiry_date, expected_price
FROM purchases
