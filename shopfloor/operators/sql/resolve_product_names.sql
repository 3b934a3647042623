WITH idx AS (
  SELECT name, COUNT(DISTINCT id) AS matches, MIN(id) AS only_id
  FROM product WHERE name IS NOT NULL GROUP BY name
)
SELECT a.seq, a.product_name, CAST(COALESCE(idx.matches, 0) AS BIGINT) AS matches,
       CASE WHEN idx.matches = 1 THEN idx.only_id END AS product_id,
       CASE WHEN idx.matches = 1 THEN 'resolved' WHEN COALESCE(idx.matches, 0) = 0 THEN 'unknown' ELSE 'ambiguous' END AS status
FROM stock_adjustment a LEFT JOIN idx ON idx.name = a.product_name
