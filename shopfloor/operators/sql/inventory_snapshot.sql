SELECT c.store_id, s.location, c.product_id, p.name, c.quantity
FROM (SELECT DISTINCT * FROM store_contains) c
JOIN (SELECT DISTINCT * FROM store) s ON s.id = c.store_id
JOIN (SELECT DISTINCT id, name FROM product) p ON p.id = c.product_id
