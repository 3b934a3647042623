SELECT s.location, CAST(SUM(c.quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT c.product_id) AS product_types
FROM (SELECT DISTINCT id, name FROM product) p
JOIN (SELECT DISTINCT * FROM store_contains) c ON c.product_id = p.id
JOIN store s ON s.id = c.store_id
WHERE starts_with(p.name, 'Laptop')
GROUP BY s.location
