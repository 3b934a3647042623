SELECT i.id AS invoice_id, i.type, COUNT(*) AS lines,
       CAST(CASE WHEN COUNT(*) = COUNT(p.price * ic.quantity) THEN SUM(p.price * ic.quantity) END AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT * FROM invoice_contains) ic
JOIN invoice i ON i.id = ic.invoice_id
JOIN (SELECT DISTINCT * FROM product) p ON p.id = ic.product_id
GROUP BY i.id, i.type
