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
  SELECT 'Customer' AS sl, customer_id AS si, 'Product' AS dl, product_id AS di, weight AS w FROM e
  UNION ALL
  SELECT 'Product', product_id, 'Customer', customer_id, weight FROM e),
tot AS (SELECT sl, si, sum(w) AS wt FROM g GROUP BY 1, 2),
sh AS MATERIALIZED (SELECT g.sl, g.si, g.dl, g.di, CAST(g.w AS DOUBLE) / tot.wt AS share FROM g JOIN tot USING (sl, si)),
r0 AS MATERIALIZED (SELECT label, id, 0.15 AS score FROM nodes),
r1 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r0 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r2 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r1 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r3 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r2 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r4 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r3 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r5 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r4 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r6 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r5 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r7 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r6 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r8 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r7 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r9 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r8 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r10 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r9 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r11 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r10 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r12 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r11 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r13 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r12 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r14 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r13 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r15 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r14 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r16 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r15 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r17 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r16 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r18 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r17 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r19 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r18 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
r20 AS MATERIALIZED (
  SELECT n.label, n.id, 0.15 + 0.85 * coalesce(s.c, 0) AS score
  FROM nodes n LEFT JOIN (
    SELECT sh.dl, sh.di, sum(r.score * sh.share) AS c
    FROM sh JOIN r19 r ON r.label = sh.sl AND r.id = sh.si GROUP BY 1, 2) s
  ON s.dl = n.label AND s.di = n.id),
scores AS (SELECT label, id, round(score, 6) AS score FROM r20)
SELECT label, id, score FROM scores
