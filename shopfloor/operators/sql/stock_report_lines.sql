SELECT c.stock_id, c.product_id, p.name, c.quantity,
       CAST(c.quantity * p.price AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT * FROM stock_contains WHERE stock_id = 1) c
JOIN (SELECT DISTINCT * FROM product) p ON p.id = c.product_id
