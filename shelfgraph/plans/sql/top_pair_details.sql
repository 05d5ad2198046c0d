WITH pairs AS (
SELECT a.product_name AS product_id_1, b.product_name AS product_id_2, a.purchase_date, a.customer_id
FROM purchases a
JOIN purchases b
  ON a.customer_id = b.customer_id AND a.purchase_date = b.purchase_date AND a.product_name < b.product_name
),
top AS (
  SELECT product_id_1, product_id_2, count(*) AS count FROM pairs GROUP BY 1, 2
  ORDER BY count DESC, product_id_1, product_id_2 LIMIT 5)
SELECT p.customer_id, p.product_id_1, p.product_id_2, p.purchase_date
FROM pairs p JOIN top t ON p.product_id_1 = t.product_id_1 AND p.product_id_2 = t.product_id_2
