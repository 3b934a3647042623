WITH idx AS (
  SELECT name, COUNT(DISTINCT id) AS matches, MIN(id) AS only_id
  FROM product WHERE name IS NOT NULL GROUP BY name
), judged AS (
  SELECT a.seq, a.store_id, a.stock_id,
         CASE WHEN idx.matches = 1 THEN idx.only_id END AS product_id,
         CASE WHEN COALESCE(idx.matches, 0) = 0 THEN 'unknown_product'
              WHEN idx.matches >= 2 THEN 'ambiguous_product'
              WHEN a.quantity IS NULL THEN 'constraint_violation'
              ELSE 'accepted' END AS status
  FROM stock_adjustment a LEFT JOIN idx ON idx.name = a.product_name
), sr AS (SELECT store_id, product_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM store_contains) GROUP BY 1, 2),
   kr AS (SELECT stock_id, product_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM stock_contains) GROUP BY 1, 2)
SELECT j.seq, j.product_id, j.status,
       CAST(CASE WHEN j.status = 'accepted' THEN COALESCE(sr.n, 0) ELSE 0 END AS BIGINT) AS store_rows_changed,
       CAST(CASE WHEN j.status = 'accepted' THEN COALESCE(kr.n, 0) ELSE 0 END AS BIGINT) AS stock_rows_changed
FROM judged j
LEFT JOIN sr ON sr.store_id = j.store_id AND sr.product_id = j.product_id
LEFT JOIN kr ON kr.stock_id = j.stock_id AND kr.product_id = j.product_id
