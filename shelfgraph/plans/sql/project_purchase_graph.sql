WITH e AS (
  SELECT customer_id, product_id, count(*) AS weight FROM (
    SELECT DISTINCT customer_id, product_name AS product_id, purchase_date FROM purchases
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NOT NULL)
  GROUP BY 1, 2)
SELECT 'Customer' AS src_label, customer_id AS src_id, 'Product' AS dst_label, product_id AS dst_id, weight FROM e
UNION ALL
SELECT 'Product', product_id, 'Customer', customer_id, weight FROM e
