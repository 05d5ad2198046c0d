SELECT DISTINCT customer_id, customer_name, email_id FROM purchases
