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
location_nodes AS (
  SELECT location_id, country_code, postal_code, place_name, latitude, longitude, accuracy FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
                                 ORDER BY country_code DESC NULLS LAST, postal_code DESC NULLS LAST,
                                          place_name DESC NULLS LAST, latitude DESC NULLS LAST,
                                          longitude DESC NULLS LAST, accuracy DESC NULLS LAST) AS rn
    FROM locations WHERE location_id IS NOT NULL) WHERE rn = 1
),
located_at AS (
  SELECT DISTINCT l.customer_id, l.location_id
  FROM customer_locations l
  WHERE l.location_id IN (SELECT location_id FROM locations)
    AND l.customer_id IN (SELECT customer_id FROM customer_nodes))
SELECT e.customer_id, c.customer_name, e.location_id, n.latitude, n.longitude
FROM located_at e
LEFT JOIN customer_nodes c ON c.customer_id = e.customer_id
LEFT JOIN location_nodes n ON n.location_id = e.location_id
