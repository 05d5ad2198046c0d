SELECT customer_id, product_name AS product_id, purchase_date, quantity, unit_price FROM purchases
