WITH lines AS (
  SELECT product_in_avg_expiry_file AS category, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         unit_price * quantity AS value, least(greatest(percentage_consumed / 100, 0), 1) AS share,
         buying_customer_id IS NOT NULL AS resold
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE expiry_date < DATE '2024-12-31' AND quantity > 0 AND purchase_date IS NOT NULL
    AND unit_price IS NOT NULL AND NOT isnan(unit_price)
    AND percentage_consumed IS NOT NULL AND NOT isnan(percentage_consumed)
),
parts AS (
  SELECT category, month, value, value * share AS consumed,
         CASE WHEN resold THEN value - value * share ELSE 0 END AS passed_on,
         CASE WHEN resold THEN 0 ELSE value - value * share END AS wasted
  FROM lines
)
SELECT 'category_month', category, month, sum(value), sum(consumed), sum(passed_on), sum(wasted)
FROM parts GROUP BY category, month
UNION ALL
SELECT 'category', category, NULL, sum(value), sum(consumed), sum(passed_on), sum(wasted) FROM parts GROUP BY category
UNION ALL
SELECT 'month', NULL, month, sum(value), sum(consumed), sum(passed_on), sum(wasted) FROM parts GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, sum(value), sum(consumed), sum(passed_on), sum(wasted) FROM parts HAVING count(*) > 0
