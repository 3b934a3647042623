SELECT p.name, s.quantity
FROM (SELECT DISTINCT * FROM stock_contains WHERE stock_id = 1) s
JOIN (SELECT DISTINCT id, name FROM product) p ON p.id = s.product_id
