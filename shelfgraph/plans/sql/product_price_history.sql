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
),
edges AS (
  SELECT * FROM batch
  UNION ALL
  SELECT * FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id
                                            AND b.purchase_date = s.purchase_date)
),
daily AS (
  SELECT product_id, purchase_date AS day, max(unit_price) AS price FROM edges
  WHERE unit_price IS NOT NULL AND NOT isnan(unit_price) GROUP BY ALL
),
-- Days of one unbroken run share the difference between their two row numbers.
runs AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
          - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
  FROM daily
),
starts AS (SELECT product_id, min(day) AS valid_from, price FROM runs GROUP BY product_id, price, run)
SELECT s.product_id, s.valid_from,
       (SELECT CAST(min(n.valid_from) - INTERVAL 1 DAY AS DATE) FROM starts n
        WHERE n.product_id = s.product_id AND n.valid_from > s.valid_from) AS valid_to,
       s.price
FROM starts s
