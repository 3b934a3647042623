SELECT invoice_id, COUNT(product_id) AS item_count
FROM (SELECT DISTINCT * FROM invoice_contains)
GROUP BY invoice_id
