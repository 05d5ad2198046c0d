WITH pairs AS (
SELECT a.product_name AS product_id_1, b.product_name AS product_id_2, a.purchase_date, a.customer_id
FROM purchases a
JOIN purchases b
  ON a.customer_id = b.customer_id AND a.purchase_date = b.purchase_date AND a.product_name < b.product_name
),
products AS (
  SELECT product_id, unit_price, category, avg_expiry_days FROM (
    SELECT product_name AS product_id, unit_price, product_in_avg_expiry_file AS category, avg_expiry_days,
           row_number() OVER (PARTITION BY product_name
                              ORDER BY unit_price DESC NULLS LAST, product_in_avg_expiry_file DESC NULLS LAST,
                                       avg_expiry_days DESC NULLS LAST) AS rn
    FROM purchases WHERE product_name IS NOT NULL) WHERE rn = 1
)
SELECT p.product_id_1 AS product1, p.product_id_2 AS product2, p1.category,
       count(DISTINCT (p.customer_id, p.purchase_date)) AS bought_together_count
FROM pairs p JOIN products p1 ON p1.product_id = p.product_id_1
             JOIN products p2 ON p2.product_id = p.product_id_2
WHERE p1.category = p2.category
GROUP BY 1, 2, 3
