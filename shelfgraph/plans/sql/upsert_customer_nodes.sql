WITH stored AS (
  WITH named AS (
    SELECT customer_id, customer_name, email_id FROM (
      SELECT customer_id, customer_name, email_id,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY customer_name DESC NULLS LAST, email_id DESC NULLS LAST) AS rn
      FROM purchases WHERE customer_id IS NOT NULL) WHERE rn = 1),
  buyers AS (
    SELECT DISTINCT buying_customer_id AS customer_id FROM purchases
    WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL)
  SELECT customer_id, customer_name, email_id FROM named
  UNION ALL
  SELECT customer_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM buyers
  WHERE customer_id NOT IN (SELECT customer_id FROM named)
),
batch_named AS (
  SELECT customer_id, customer_name, email_id FROM (
      SELECT customer_id, customer_name, email_id,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY customer_name DESC NULLS LAST, email_id DESC NULLS LAST) AS rn
      FROM purchase_corrections WHERE customer_id IS NOT NULL) WHERE rn = 1
),
batch_buyers AS (
  SELECT DISTINCT buying_customer_id AS customer_id FROM purchase_corrections
  WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL)
SELECT customer_id, customer_name, email_id FROM batch_named
UNION ALL
SELECT * FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM batch_named)
UNION ALL
SELECT customer_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM batch_buyers
WHERE customer_id NOT IN (SELECT customer_id FROM batch_named) AND customer_id NOT IN (SELECT customer_id FROM stored)
