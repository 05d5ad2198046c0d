WITH s AS (
  SELECT DISTINCT customer_id AS u, buying_customer_id AS v, selling_date FROM purchases
  WHERE customer_id IS NOT NULL AND buying_customer_id IS NOT NULL AND selling_date IS NOT NULL),
d AS (SELECT u AS src_id, v AS dst_id FROM s UNION ALL SELECT v, u FROM s)
SELECT src_id, dst_id, count(*) AS weight FROM d GROUP BY 1, 2
