WITH lines AS (
  SELECT c.stock_id, c.quantity * p.price AS v
  FROM (SELECT DISTINCT * FROM stock_contains) c
  JOIN (SELECT DISTINCT * FROM product) p ON p.id = c.product_id
), agg AS (
  SELECT stock_id, COUNT(*) AS n,
         CASE WHEN COUNT(*) = COUNT(v) THEN COALESCE(SUM(v), 0) END AS total
  FROM lines GROUP BY stock_id
)
SELECT s.id AS stock_id, s.location, CAST(COALESCE(a.n, 0) AS BIGINT) AS lines,
       CAST(CASE WHEN a.n IS NULL THEN 0 ELSE a.total END AS DECIMAL(38,2)) AS total_value
FROM stock s LEFT JOIN agg a ON a.stock_id = s.id
