SELECT s.id AS store_id, s.location, CAST(SUM(c.quantity) AS BIGINT) AS units,
       CAST(SUM(c.quantity * p.price) AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT * FROM store_contains) c
JOIN store s ON s.id = c.store_id
JOIN (SELECT DISTINCT * FROM product) p ON p.id = c.product_id
GROUP BY s.id, s.location
