SELECT customer_id AS selling_customer_id, buying_customer_id, selling_date
FROM purchases
WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL
