SELECT a.product_name AS product_id_1, b.product_name AS product_id_2, a.purchase_date, a.customer_id
FROM purchases a
JOIN purchases b
  ON a.customer_id = b.customer_id AND a.purchase_date = b.purchase_date AND a.product_name < b.product_name
