WITH sales AS (
  SELECT customer_id AS s, buying_customer_id AS b, selling_date AS day FROM purchases
  WHERE customer_id <> buying_customer_id AND selling_date IS NOT NULL),
both_ways AS (SELECT s AS a, b, day FROM sales UNION ALL SELECT b, s, day FROM sales),
past AS (SELECT DISTINCT a, b FROM both_ways WHERE day < DATE '2024-07-01'),
later AS (SELECT DISTINCT a, b FROM both_ways WHERE day >= DATE '2024-07-01'),
deg AS (SELECT a AS z, count(*) AS d FROM past GROUP BY 1),
scored AS (
  SELECT x.a, y.b, round(sum(1 / ln(d)), 6) AS score
  FROM past x JOIN past y ON x.b = y.a AND x.a <> y.b JOIN deg ON z = x.b
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.a = x.a AND p.b = y.b)
  GROUP BY 1, 2)
SELECT a AS customer_id, CAST(rank AS INTEGER) AS rank, b AS partner_id, score,
       EXISTS (SELECT 1 FROM later l WHERE l.a = r.a AND l.b = r.b) AS came_true
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS rank FROM scored) r
WHERE rank <= 10
