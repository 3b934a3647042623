SELECT s.id AS store_id, i.date, COUNT(DISTINCT i.id) AS sales,
       CAST(SUM(p.price * ic.quantity) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT * FROM store) s
JOIN (SELECT DISTINCT * FROM cash_register) r ON r.store_id = s.id
JOIN (SELECT DISTINCT * FROM invoice) i ON i.cash_register_id = r.id AND i.type = 'sale'
JOIN (SELECT DISTINCT * FROM invoice_contains) ic ON ic.invoice_id = i.id
JOIN (SELECT DISTINCT * FROM product) p ON p.id = ic.product_id
GROUP BY s.id, i.date
