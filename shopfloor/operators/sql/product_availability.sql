WITH st AS (
  SELECT product_id, COUNT(DISTINCT store_id) AS stores, SUM(quantity) AS units
  FROM (SELECT DISTINCT * FROM store_contains) GROUP BY product_id
), wh AS (
  SELECT product_id, COUNT(DISTINCT stock_id) AS warehouses, SUM(quantity) AS units
  FROM (SELECT DISTINCT * FROM stock_contains) GROUP BY product_id
)
SELECT p.id AS product_id, p.name,
       CAST(COALESCE(st.stores, 0) AS BIGINT) AS stores,
       CAST(COALESCE(st.units, 0) AS BIGINT) AS store_units,
       CAST(COALESCE(wh.warehouses, 0) AS BIGINT) AS warehouses,
       CAST(COALESCE(wh.units, 0) AS BIGINT) AS warehouse_units
FROM (SELECT DISTINCT id, name FROM product) p
LEFT JOIN st ON st.product_id = p.id
LEFT JOIN wh ON wh.product_id = p.id
