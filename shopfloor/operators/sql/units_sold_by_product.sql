SELECT p.id AS product_id, p.name, COUNT(*) AS lines, CAST(SUM(ic.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(p.price * ic.quantity) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM invoice_contains) ic
JOIN (SELECT DISTINCT * FROM product) p ON p.id = ic.product_id
WHERE ic.invoice_id IN (SELECT id FROM invoice WHERE type = 'sale')
GROUP BY p.id, p.name
