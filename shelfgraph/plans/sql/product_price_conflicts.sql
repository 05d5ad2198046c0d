SELECT product_name AS product_id, count(DISTINCT unit_price) AS prices,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM purchases
WHERE product_name IS NOT NULL AND unit_price IS NOT NULL
GROUP BY product_name
HAVING count(DISTINCT unit_price) >= 2
