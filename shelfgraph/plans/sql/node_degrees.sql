WITH customer_nodes AS (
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
nodes AS (
  SELECT 'Customer' AS label, customer_id AS id FROM customer_nodes
  UNION ALL
  SELECT DISTINCT 'Product', product_name FROM purchases WHERE product_name IS NOT NULL),
e AS (
  SELECT customer_id, product_id, count(*) AS weight FROM (
    SELECT DISTINCT customer_id, product_name AS product_id, purchase_date FROM purchases
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND purchase_date IS NOT NULL)
  GROUP BY 1, 2),
g AS (
  SELECT 'Customer' AS label, customer_id AS id, count(*) AS degree, sum(weight) AS weighted_degree FROM e GROUP BY 1, 2
  UNION ALL
  SELECT 'Product', product_id, count(*), sum(weight) FROM e GROUP BY 1, 2)
SELECT n.label, n.id, coalesce(g.degree, 0) AS degree, CAST(coalesce(g.weighted_degree, 0) AS BIGINT) AS weighted_degree
FROM nodes n LEFT JOIN g ON g.label = n.label AND g.id = n.id
