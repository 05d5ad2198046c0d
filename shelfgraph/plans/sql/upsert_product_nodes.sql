WITH stored AS (
  SELECT product_id, unit_price, category, avg_expiry_days FROM (
    SELECT product_name AS product_id, unit_price, product_in_avg_expiry_file AS category, avg_expiry_days,
           row_number() OVER (PARTITION BY product_name
                              ORDER BY unit_price DESC NULLS LAST, product_in_avg_expiry_file DESC NULLS LAST,
                                       avg_expiry_days DESC NULLS LAST) AS rn
    FROM purchases WHERE product_name IS NOT NULL) WHERE rn = 1
),
batch AS (
  SELECT product_id, unit_price, category, avg_expiry_days FROM (
    SELECT product_name AS product_id, unit_price, product_in_avg_expiry_file AS category, avg_expiry_days,
           row_number() OVER (PARTITION BY product_name
                              ORDER BY unit_price DESC NULLS LAST, product_in_avg_expiry_file DESC NULLS LAST,
                                       avg_expiry_days DESC NULLS LAST) AS rn
    FROM purchase_corrections WHERE product_name IS NOT NULL) WHERE rn = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored WHERE product_id NOT IN (SELECT product_id FROM batch)
