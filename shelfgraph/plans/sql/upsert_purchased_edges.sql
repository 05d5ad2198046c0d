WITH stored AS (
  SELECT customer_id, product_id, purchase_date, quantity, unit_price FROM (
    SELECT customer_id, product_name AS product_id, purchase_date, quantity, unit_price,
           row_number() OVER (PARTITION BY customer_id, product_name, purchase_date
                              ORDER BY quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
    FROM purchases
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NOT NULL) WHERE rn = 1
),
batch AS (
  SELECT customer_id, product_id, purchase_date, quantity, unit_price FROM (
    SELECT customer_id, product_name AS product_id, purchase_date, quantity, unit_price,
           row_number() OVER (PARTITION BY customer_id, product_name, purchase_date
                              ORDER BY quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
    FROM purchase_corrections
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NOT NULL) WHERE rn = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id
                                          AND b.purchase_date = s.purchase_date)
